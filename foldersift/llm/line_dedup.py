"""Removing passages of several lines that the corpus repeats, with built-in functions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldersift.operators.joins import skew_join
from foldersift.sources.scratch import stage

_WINDOW_KEY = ["hash_high", "hash_low"]


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """``docs`` with all but the first occurrence of every ``window`` consecutive lines removed.

    Lines end at a line feed and are compared without the white space around them. Blank lines
    aren't counted; they go only from within a removed window. Occurrences are ordered by
    ``doc_id``, then by position, so a passage also yields to itself earlier in its document.
    ``text`` is rewritten, and ``removed_lines`` lists the positions that went, from 0.

    Every row stays, even if no line does. Null and empty texts, texts of fewer lines and rows
    without an id are unchanged. Repeated rows are one occurrence and get one result; different
    texts under one id are ordered by their hash. A column named ``removed_lines`` is replaced,
    all others are kept, and an empty table gives an empty result. A very long text is handled
    whole, in time that grows with its length.
    """
    if window < 1:
        raise ValueError("A window holds at least one line")
    keyed = docs.selectExpr("doc_id", "xxhash64(text) AS version", "struct(*) AS row")
    covered = _find_duplicate_lines(stage(_windows(docs, window)))
    # The lambda names the lines, so they are split once even where Catalyst copies the expression.
    remainder = r"""transform(array(split(row.text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), covered), at -> lines[at]), '\n'
    ))[0]"""
    rewritten = (
        F.col("row")
        .withField("text", F.expr(f"IF(covered IS NULL, row.text, {remainder})"))
        .withField("removed_lines", F.expr("coalesce(covered, array())"))
    )
    joined = skew_join(keyed, covered, ["doc_id", "version"], "left")
    return joined.select(rewritten.alias("row")).select("row.*")


def _windows(docs: DataFrame, window: int) -> DataFrame:
    """Each window's first and last line, and a hash wide enough for trillions of windows."""
    numbered = r"""transform(
        split(text, '\n'), (line, at) -> named_struct('at', at, 'line', btrim(line, ' \t\r')))"""
    lines = ", ".join(f"filled[i + {offset}].line" for offset in range(window))
    return (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .selectExpr(
            "doc_id",
            "xxhash64(text) AS version",
            f"filter({numbered}, x -> x.line != '') AS filled",
        )
        .selectExpr(
            "doc_id",
            "version",
            f"""inline(transform(
                slice(filled.at, 1, greatest(size(filled) - {window - 1}, 0)),
                (at, i) -> named_struct(
                    'first_line', at, 'last_line', filled[i + {window - 1}].at,
                    'hash_high', xxhash64({lines}), 'hash_low', xxhash64(1, {lines}))))""",
        )
    )


def _find_duplicate_lines(windows: DataFrame) -> DataFrame:
    """Per document, the merged positions of its windows that also occur earlier."""
    place = F.struct("doc_id", "version", "first_line")
    repeated = (
        windows.groupBy(*_WINDOW_KEY)
        .agg(F.min(place).alias("earliest"), F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    later = skew_join(windows, repeated, _WINDOW_KEY).where(place != F.col("earliest"))
    positions = F.flatten(F.collect_set(F.sequence("first_line", "last_line")))
    return later.groupBy("doc_id", "version").agg(
        F.sort_array(F.array_distinct(positions)).alias("covered")
    )
