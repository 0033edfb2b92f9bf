"""Removal of passages that repeat, by overlapping windows of consecutive lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _windows(lines: Column, width: int) -> Column:
    """Digest of each run of ``width`` consecutive lines, by start; empty where there are fewer lines."""
    joined = reduce(
        lambda made, ahead: F.zip_with(made, F.slice(lines, ahead + 1, F.size(lines)), lambda a, b: F.concat(a, F.lit("\n"), b)),
        range(1, width),
        lines,
    )
    whole = F.slice(joined, 1, F.greatest(F.size(lines) - (width - 1), F.lit(0)))
    return F.transform(whole, lambda text: F.unhex(F.md5(text)))


def dedupe_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """``docs`` with every later occurrence of a repeated run of ``width`` lines cut from ``text``.

    The first occurrence, by (doc_id, place in the text), stays; nulls sort first. Later
    ones may overlap each other and the first: their lines are merged and go once, so of a
    line that repeats many times in a row one copy stays. Lines compare exactly. Texts
    with fewer than ``width`` lines, empty and null ones stay as they are. A text whose
    every line goes becomes empty; no row is dropped. Rows equal in doc_id and text are
    one document and keep equal texts.

    Adds ``n_lines`` (0 for null) and ``n_removed`` (lines cut), replacing columns of those names.
    """
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    # Lines are split below a shuffle or join, so the lambdas above it read them instead of splitting again.
    parts = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), F.split("text", "\n", -1).alias("lines"),
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
    )
    placed = parts.select("id", "version", F.posexplode(_windows(F.col("lines"), width)).alias("place", "window"))
    at = F.struct("id", "version", "place")
    # Partial counts and minima come first, so a window found everywhere costs a task one row.
    repeated = placed.groupBy("window").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = placed.join(repeated.select("window", "first"), "window").where(~at.eqNullSafe(F.col("first")))
    cut = later.groupBy(F.col("id").alias("cut_id"), F.col("version").alias("cut_version")).agg(
        F.collect_set("place").alias("starts")
    )
    size = F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0))
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + (width - 1))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), covered)
    text = F.when(F.col("starts").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    )
    joined = parts.join(
        cut, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version")), "left"
    )
    cut_size = F.when(F.col("starts").isNull(), 0).otherwise(size - F.size(kept))
    # The row's own columns come back only here, so none of them can stand in for one used above.
    made = joined.select("row", text.alias("made_text"), size.alias("made_size"), cut_size.alias("made_cut"))
    columns = [F.col("made_text").alias("text") if c == "text" else F.col("row").getField(c).alias(c)
               for c in docs.columns if c not in ("n_lines", "n_removed")]
    return made.select(*columns, F.col("made_size").alias("n_lines"), F.col("made_cut").alias("n_removed"))
