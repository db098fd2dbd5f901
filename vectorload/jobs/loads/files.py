"""Jobs that load CSV and JSON files and quarantine malformed lines and files."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vectorload.jobs.classes import (
    AUTHOR_LIST,
    BOOK,
    CLASSES_BY_FOLDER,
    EXPORTED_ARTICLE,
    MOVIE,
)
from vectorload.jobs.tables import read_table
from vectorload.jobs.workspace import Workspace
from vectorload.plans.files import load_csv, load_json, load_json_files
from vectorload.plans.load import load
from vectorload.sources import csv_files, json_files


def load_movies_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load each valid CSV line as a movie, lowercasing the title, actors and director.

    The job fails unless the target's object count matches the number of valid lines.
    """
    workspace = Workspace(spark, work_dir, MOVIE)
    records = csv_files.select_valid_records(_parse_movie_lines(spark, data_dir))
    lowercase_cols = {name: F.lower(name) for name in ("title", "actors", "director")}
    observation = Observation()
    observed = records.observe(observation, F.count("*").alias("records"))
    load(
        observed.withColumns(lowercase_cols), workspace.options(MOVIE), checkFirst=False
    )
    workspace.check_count(MOVIE, observation.get["records"])
    return workspace.loaded(MOVIE).select("object_id", "properties.*")


def load_csv_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the CSV files unmodified and return the line count and loaded object count per file.

    The header is not counted. Write receipts map each object back to its source file.
    """
    workspace = Workspace(spark, work_dir, MOVIE)
    records = csv_files.select_valid_records(
        _parse_movie_lines(spark, data_dir), keep=["file_id"]
    )
    load(records, workspace.options(MOVIE, receipts=True), keep="file_id")
    lines = read_table(spark, data_dir, "movie_lines").filter(F.col("line_no") != 1)
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    object_counts = (
        workspace.traced(MOVIE)
        .groupBy("trace.file_id")
        .agg(F.count("*").alias("object_count"))
    )
    return line_counts.join(object_counts, "file_id", "left").fillna(0)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that the movie load skips, with file, line number and reason."""
    invalid_lines = csv_files.select_invalid_lines(_parse_movie_lines(spark, data_dir))
    return Workspace(spark, work_dir).save(
        "quarantine", invalid_lines.select("file_id", "line_no", "reason", "line_text")
    )


def load_json_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load both JSON folders and return the object count and skipped file count per class."""
    workspace = Workspace(spark, work_dir, *CLASSES_BY_FOLDER.values())
    result_dfs = []
    for folder, definition in CLASSES_BY_FOLDER.items():
        skipped = _load_folder(workspace, data_dir, folder)
        result_dfs.append(
            skipped.select(F.lit(definition.name).alias("class_name"), "reason")
        )
        result_dfs.append(
            workspace.loaded(definition).select(
                "class_name", F.lit(None).alias("reason")
            )
        )
    return (
        functools.reduce(lambda acc, df: acc.union(df), result_dfs)
        .groupBy("class_name")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("object_count"),
            F.count("reason").alias("skipped_files"),
        )
    )


def load_books_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load books with a nested author. Missing author fields are not filled with defaults."""
    workspace = Workspace(spark, work_dir, BOOK)
    _load_folder(workspace, data_dir, "books")
    author = F.col("properties.author")
    return workspace.loaded(BOOK).select(
        "object_id",
        "properties.title",
        author.isNotNull().alias("has_author"),
        author["name"].isNotNull().alias("has_name"),
        author["name"]["firstName"].alias("first_name"),
        author["name"]["lastName"].alias("last_name"),
        author["age"].alias("age"),
    )


def load_authors_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load author lists as arrays of nested objects. Null authors are dropped."""
    workspace = Workspace(spark, work_dir, AUTHOR_LIST)
    _load_folder(workspace, data_dir, "authors")
    authors = F.col("properties.authors")
    return workspace.loaded(AUTHOR_LIST).select(
        "object_id",
        "properties.genre",
        authors["firstName"].alias("first_names"),
        authors["lastName"].alias("last_names"),
        authors["isAlive"].alias("alive_flags"),
        authors["age"].alias("ages"),
    )


def _load_folder(workspace: Workspace, data_dir: str, folder: str) -> DataFrame:
    """Load a folder's documents into its class and return a report of the skipped files."""
    options = workspace.options(CLASSES_BY_FOLDER[folder])
    return load_json_files(
        _read_folder_files(workspace.spark, data_dir, folder), options
    ).skipped


def load_folders(workspace: Workspace, root: str) -> DataFrame:
    """Load the movies (CSV), books and authors (JSON) folders under ``root`` into their classes.

    Movie titles are lowercased. Skipped lines and files are reported with their path under
    ``skipped``. The job fails unless each class's object count matches its valid record count.
    Returns each object's class_name, file_path, object_id and label (its title or genre).
    """
    workspace.target.create_classes(MOVIE, *CLASSES_BY_FOLDER.values())
    loaded_dfs = []
    for folder, definition in {"movies": MOVIE, **CLASSES_BY_FOLDER}.items():
        load_args = (
            workspace.spark,
            f"{root}/{folder}",
            workspace.options(definition, receipts=True),
        )
        is_csv = definition is MOVIE
        result = (
            load_csv(*load_args, {"title": F.lower("title")})
            if is_csv
            else load_json(*load_args)
        )
        workspace.save(f"skipped/{folder}", result.skipped)
        workspace.check_count(definition, result.records)
        label = F.col(
            "properties.genre" if definition is AUTHOR_LIST else "properties.title"
        )
        file_path = F.col("trace.file_id").alias("file_path")
        objects = workspace.traced(definition)
        loaded_dfs.append(
            objects.select("class_name", file_path, "object_id", label.alias("label"))
        )
    return functools.reduce(lambda acc, df: acc.union(df), loaded_dfs)


def load_article_exports(workspace: Workspace, folder: str) -> DataFrame:
    """Load the article CSV exports in ``folder``, mapping the ``Name`` header to the title.

    Invalid records are reported with their path under ``skipped``. The job fails unless the class's
    object count matches the valid record count. Returns the loaded objects.
    """
    workspace.target.create_classes(EXPORTED_ARTICLE)
    options = workspace.options(EXPORTED_ARTICLE)
    result = load_csv(
        workspace.spark,
        folder,
        options,
        header_names={"title": "Name"},
        multi_line=True,
    )
    workspace.save("skipped", result.skipped)
    workspace.check_count(EXPORTED_ARTICLE, result.records)
    return workspace.loaded(EXPORTED_ARTICLE).select("object_id", "properties.*")


def conform_by_name(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load only JSON files whose keys exactly match the class schema, ignoring order and case.

    Returns the validation result for each readable file, including its extra and missing columns.
    """
    workspace = Workspace(spark, work_dir, *CLASSES_BY_FOLDER.values())
    books, authors = (
        json_files.check_columns(
            _parse_json_folder(spark, data_dir, folder), definition.schema
        )
        for folder, definition in CLASSES_BY_FOLDER.items()
    )
    report_cols = ["file_id", "extra_columns", "missing_columns", "is_accepted"]
    accepted_documents = F.when(F.col("is_accepted"), F.col("documents")).alias(
        "documents"
    )
    validated = books.union(authors).select(
        *report_cols, "folder_name", accepted_documents
    )
    validated = workspace.save("checked_files", validated)
    for folder, definition in CLASSES_BY_FOLDER.items():
        accepted = validated.filter(
            F.col("is_accepted") & (F.col("folder_name") == folder)
        )
        rows = json_files.documents(accepted, definition.json_schema, any_case=True)
        load(rows, workspace.options(definition))
    return validated.select(*report_cols)


def _parse_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.parse_lines(
        read_table(spark, data_dir, "movie_lines"), MOVIE.schema
    )


def _parse_json_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return json_files.parse_files(_read_folder_files(spark, data_dir, folder))


def _read_folder_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_table(spark, data_dir, "json_files").filter(
        F.col("folder_name") == folder
    )
