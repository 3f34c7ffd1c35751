"""Names: topic normalization, file names, and virtual episode paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (space, tab, newline, carriage return, form feed, vertical tab).
_EDGE_SPACE = r"^\s+|\s+$"


def normalize_topic(raw: Column) -> Column:
    """Trim white space and make sure the name starts with one ``/``; empty names give null.

    ``" a/b "`` gives ``/a/b``, ``"/a"`` stays, ``"  "`` is null (an error for the caller).
    Applying it twice changes nothing.
    """
    trimmed = F.regexp_replace(raw, _EDGE_SPACE, "")
    return (
        F.when(trimmed == "", F.lit(None).cast("string"))
        .when(trimmed.startswith("/"), trimmed)
        .otherwise(F.concat(F.lit("/"), trimmed))
    )


def topic_error(raw: Column) -> Column:
    """``'empty topic'`` when the name is empty after trimming, else null."""
    return F.when(F.regexp_replace(raw, _EDGE_SPACE, "") == "", F.lit("empty topic"))


def file_name(path: Column) -> Column:
    """Last path component."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stem(path: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def parent_dir(path: Column, levels: int = 1) -> Column:
    """The folder ``levels`` above a path."""
    pattern = r"^(.*)" + r"/[^/]*" * levels + r"$"
    return F.regexp_extract(path, pattern, 1)


def build_episode_path(source_path: Column, episode_index: Column) -> Column:
    """Address an episode inside a shared file: ``<path without ext>@@NNNNNN<ext>``.

    The episode number is zero-padded to six digits, more if larger.
    """
    ext = F.regexp_extract(source_path, r"(\.[^./]*)$", 1)
    base = F.regexp_replace(source_path, r"\.[^./]*$", "")
    return F.concat(base, F.lit("@@"), F.format_string("%06d", episode_index), ext)


def parse_episode_path(virtual_path: Column) -> tuple[Column, Column]:
    """Invert :func:`build_episode_path`; a path without ``@@`` is episode 0 of itself."""
    pattern = r"^(.*)@@(\d+)(\.[^./]*)?$"
    has_key = virtual_path.rlike(pattern)
    path = F.when(
        has_key,
        F.concat(F.regexp_extract(virtual_path, pattern, 1), F.regexp_extract(virtual_path, pattern, 3)),
    ).otherwise(virtual_path)
    episode = F.when(has_key, F.regexp_extract(virtual_path, pattern, 2).cast("long")).otherwise(F.lit(0).cast("long"))
    return path, episode
