import numpy as np
import pytest

from vectorload.llm import alignment
from vectorload.llm.alignment import (
    PassageConfig,
    hopeful_seeds,
    find_repeated_passages,
)


def generate_partial_copy(rng, source):
    """Interleave random shingles with ``source`` runs of varying length, up to a full passage."""
    parts, offset = [], 0
    while offset < len(source):
        run_length = rng.choice([1, 2, 18, 19, 37, 46])
        gap = rng.choice([4, 5, 22, 23, 60])
        parts += [
            source[offset : offset + run_length],
            rng.integers(2**63, size=gap, dtype=np.uint64),
        ]
        offset += run_length + rng.choice([0, 4, gap])
    return np.concatenate(parts)


@pytest.mark.parametrize(
    "passages", [PassageConfig(), PassageConfig(20, 3, 0.6), PassageConfig(threshold=1)]
)
def test_seed_pruning_does_not_change_detected_passages(monkeypatch, passages):
    rng, cases = np.random.default_rng(0), []
    for _ in range(100):
        source = rng.integers(2**63, size=500, dtype=np.uint64)
        target = generate_partial_copy(rng, source)
        cases.append((target, source, np.argwhere(target[:, None] == source), passages))
    pruned_results = [find_repeated_passages(*case) for case in cases]
    assert any(pruned_results) and any(
        len(hopeful_seeds(*case)) < len(case[2]) for case in cases
    )
    monkeypatch.setattr(
        alignment, "hopeful_seeds", lambda target, source, seeds, config: seeds
    )
    assert pruned_results == [find_repeated_passages(*case) for case in cases]
