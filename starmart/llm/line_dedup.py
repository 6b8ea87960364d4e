"""Deduplication of repeated runs of lines, using a suffix array over line ids.

Lines are split on `\\n` and compared after trimming spaces, tabs and carriage returns. Blank lines do not
interrupt a run. By default every repeated run is removed, however short, since boilerplate is often a single
line. Set `min_bytes` to keep short runs, such as a lone "Yes.".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import temp_column_name
from starmart.llm.suffix_array import find_maximal_repeats
from starmart.operators.keys import join_lookup
from starmart.operators.ordered import add_row_numbers
from starmart.storage.scratch import checkpoint

_TRIM_CHARS = " \t\r"


def find_repeated_line_runs(
    documents: DataFrame,
    min_bytes: int = 0,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find the maximal runs of lines, of at least `min_bytes`, that also start earlier in id and line order.

    Returns:
        `document` (its `id` and a hash of its text), and the run's zero-based `first_line` and `last_line`.
    """
    segments = checkpoint(
        _split_at_unique_lines(documents, id_column, text).filter(
            _total_line_bytes() >= min_bytes
        )
    )
    # Deduplicate segments before building the suffix array, so many duplicates cost no more than one.
    first_occurrences = segments.groupBy("digest").agg(F.min("start").alias("earliest"))
    segments = join_lookup(segments, first_occurrences, ["digest"])
    sequences = add_row_numbers(
        segments.filter("start = earliest").select("start", "lines"),
        ["start"],
        "sequence",
    )

    repeats = find_maximal_repeats(
        sequences.selectExpr("sequence", "lines.id AS symbols")
    )
    runs_within_segments = repeats.join(sequences, "sequence").selectExpr(
        "start", "slice(lines, place + 1, length) AS lines"
    )
    runs = (
        segments.filter("start != earliest")
        .select("start", "lines")
        .unionByName(runs_within_segments)
    )
    return runs.filter(_total_line_bytes() >= min_bytes).selectExpr(
        "start.document",
        "lines[0].number AS first_line",
        "element_at(lines, -1).number AS last_line",
    )


def remove_repeated_lines(
    documents: DataFrame,
    min_bytes: int = 0,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    name: str = "removed_lines",
) -> DataFrame:
    """Remove the runs found by `find_repeated_line_runs`, and add the removed line count as column `name`.

    The first occurrence of each line is kept, even if it repeats within the same document. No rows are dropped:
    a text with all lines removed becomes empty, and null or empty texts are unchanged. Null ids sort first. Rows
    that share an id are ordered by text hash; rows with the same id and text count as one document and get the
    same result. All other columns are preserved, except that an existing column `name` is overwritten.
    """
    document_col = temp_column_name("document")
    runs_col = temp_column_name("runs")
    repeated_runs = find_repeated_line_runs(
        documents, min_bytes, id_column=id_column, text=text
    )
    sorted_runs = F.array_sort(F.collect_list(F.struct("first_line", "last_line")))
    runs_by_document = repeated_runs.groupBy(F.col("document").alias(document_col)).agg(
        sorted_runs.alias(runs_col)
    )
    joined = join_lookup(
        documents.withColumn(document_col, _document_key(id_column, text)),
        runs_by_document,
        [document_col],
        "left",
    )

    # Maximal runs are never nested, so sorting by start also sorts by end.
    run_starts = F.col(f"{runs_col}.first_line")
    run_ends = F.array_prepend(f"{runs_col}.last_line", -1)

    def remove_runs(lines: Column) -> Column:
        def slice_between_runs(prev_end: Column, next_start: Column) -> Column:
            return F.slice(
                lines, prev_end + 2, F.greatest(next_start - prev_end - 1, F.lit(0))
            )

        remaining_lines = F.flatten(
            F.zip_with(
                run_ends, F.array_append(run_starts, F.size(lines)), slice_between_runs
            )
        )
        return F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            (F.size(lines) - F.size(remaining_lines)).alias("removed"),
        )

    deduplicated = joined.withColumn(
        runs_col,
        F.when(
            F.isnotnull(runs_col),
            F.transform(F.array(F.split(text, "\n")), remove_runs)[0],
        ),
    )
    output_columns = {
        text: F.coalesce(f"{runs_col}.text", text),
        name: F.coalesce(f"{runs_col}.removed", F.lit(0)),
    }
    return deduplicated.withColumns(output_columns).drop(document_col, runs_col)


def _document_key(id_column: str, text: str) -> Column:
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"))


def _total_line_bytes() -> Column:
    return F.expr("aggregate(lines.bytes, 0L, (total, bytes) -> total + bytes)")


def _split_at_unique_lines(
    documents: DataFrame, id_column: str, text: str
) -> DataFrame:
    """Split documents into segments at lines that are unique in the corpus, which no repeated run can span."""

    def to_numbered_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("text")
        )

    numbered_lines = F.transform(F.split(text, "\n"), to_numbered_line)
    non_blank_lines = F.posexplode(
        F.filter(numbered_lines, lambda line: line["text"] != "")
    ).alias("place", "line")
    lines = checkpoint(
        documents.select(_document_key(id_column, text).alias("document"), text)
        .select("document", non_blank_lines)
        .selectExpr(
            "document",
            "place",
            "line.number",
            "octet_length(line.text) bytes",
            "unhex(md5(line.text)) id",
        )
    )
    repeated_ids = lines.groupBy("id").count().filter("count > 1").select("id")
    sorted_lines = F.expr(
        "array_sort(collect_set(struct(place, number, bytes, id))) AS repeated"
    )
    segment_ends_expr = "filter(sequence(1, size(repeated)), i -> NOT get(repeated, i).place <=> repeated[i - 1].place + 1)"
    slice_segment_expr = "(end, i) -> slice(repeated, nvl(get(ends, i - 1), 0) + 1, end - nvl(get(ends, i - 1), 0))"
    return (
        join_lookup(lines, repeated_ids, ["id"])
        .groupBy("document")
        .agg(sorted_lines)
        .withColumn("ends", F.expr(segment_ends_expr))
        .selectExpr(
            "document", f"explode(transform(ends, {slice_segment_expr})) AS lines"
        )
        .selectExpr(
            "struct(document, lines[0].number AS line) AS start",
            "unhex(md5(array_join(transform(lines.id, id -> hex(id)), ''))) AS digest",
            "lines",
        )
    )
