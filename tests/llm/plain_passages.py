"""Brute-force reference for passage deduplication: align each document with all earlier ones."""

from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import split_words


def hash_shingles(content):
    words = split_words(content, lower=True)
    return [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]


def find_matching_runs(target, source):
    """Return every maximal run of matching shingles as (target offset, source offset, length)."""
    source_positions, runs = defaultdict(list), []
    for source_pos, shingle in enumerate(source):
        source_positions[shingle].append(source_pos)
    for target_pos, shingle in enumerate(target):
        for source_pos in source_positions.get(shingle, ()):
            if (
                not target_pos
                or not source_pos
                or target[target_pos - 1] != source[source_pos - 1]
            ):
                length = 1
                max_length = min(len(target) - target_pos, len(source) - source_pos)
                while (
                    length < max_length
                    and target[target_pos + length] == source[source_pos + length]
                ):
                    length += 1
                runs.append((target_pos, source_pos, length))
    return runs


def find_repeated_words(target, source):
    """Return the indices of the words in ``target`` that belong to a repeated passage.

    A repeated passage spans at least 46 shingles and has a Jaccard similarity of at least 0.8
    with a span of ``source``.
    """
    target_pos, source_pos, sizes = np.array(find_matching_runs(target, source)).T
    # overlap[j, i] is the maximum number of shared shingles over any chain of runs from i to j.
    overlap = np.full((len(target_pos), len(target_pos)), -np.inf)
    for run in range(len(target_pos)):
        is_predecessor = (target_pos + sizes <= target_pos[run]) & (
            source_pos + sizes <= source_pos[run]
        )
        overlap[run] = overlap[is_predecessor].max(axis=0, initial=-np.inf) + sizes[run]
        overlap[run, run] = sizes[run]
    target_lengths, source_lengths = (
        (starts + sizes)[:, None] - starts for starts in (target_pos, source_pos)
    )
    is_passage = (target_lengths >= 46) & (
        5 * overlap >= 4 * (target_lengths + source_lengths - overlap)
    )
    ends = np.where(is_passage, (target_pos + sizes)[:, None] + 4, 0).max(axis=0)
    return set().union(*map(range, target_pos, ends))


def reference_removed_words(rows):
    """Map each doc_id to the word indices of passages repeated from any earlier document."""
    inverted_index = defaultdict(list)
    doc_shingles = []
    removed_words = {}
    for doc_id, content in sorted(rows):
        shingles = hash_shingles(content)
        # A repeated passage must share at least 37 shingles with its source.
        counts = Counter(
            doc_idx
            for shingle in shingles
            for doc_idx in inverted_index.get(shingle, ())
        )
        removed_words[doc_id] = set()
        for doc_idx, count in counts.most_common():
            if count >= 37 and len(removed_words[doc_id]) < len(shingles) + 4:
                removed_words[doc_id] |= find_repeated_words(
                    shingles, doc_shingles[doc_idx]
                )
        for shingle in set(shingles):
            inverted_index[shingle].append(len(doc_shingles))
        doc_shingles.append(shingles)
    return removed_words


def spans_to_word_indices(content, removed_spans):
    """Convert the character ranges in ``removed_spans`` to a set of word indices."""
    ranges = (
        [len(split_words(content[:offset])) for offset in span[:2]]
        for span in removed_spans
    )
    return set().union(*(range(*bounds) for bounds in ranges))
