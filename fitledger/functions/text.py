"""Column helpers for parsing whole-file strings into lines, tokens and CSV cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

TOKEN_PATTERN = r"[^ \t\r]+"
# Matches a comma, any quoted segments (which may contain commas), then the rest of the cell.
CSV_CELL_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'
QUOTED_CELL_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'


def once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does not inline generators.
    """
    return explode(array(value))


def split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def tokens(line: Column | str) -> Column:
    """Tokenize a line on spaces, tabs and carriage returns."""
    return regexp_extract_all(line, lit(TOKEN_PATTERN), 0)


def normalize_lines(text: Column | str) -> Column:
    """Return the non-blank lines, trimmed and with tokens separated by single spaces."""
    collapsed = regexp_replace(text, r"[ \t\r]{2,}+|[\t\r]", " ")
    return array_remove(transform(split_lines(collapsed), lambda line: trim(line)), "")


def remove_carriage_returns(text: Column | str) -> Column:
    return replace(text, lit("\r"), lit(""))


def parse_csv_line(line: Column | str) -> Column:
    """Parse a CSV line with any number of cells, stripping enclosing quotes and unescaping doubled quotes."""

    def unquote(cell: Column) -> Column:
        unescaped = replace(
            regexp_replace(cell, QUOTED_CELL_PATTERN, "$1$2"), lit('""'), lit('"')
        )
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    return transform(
        regexp_extract_all(concat(lit(","), line), lit(CSV_CELL_PATTERN), 1), unquote
    )


def explode_lines(
    documents: DataFrame, text: Column | str, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per line with ``keep_cols``, ``line_no`` (1-based, counting empty lines) and ``line``."""
    lines = documents.select(
        *keep_cols, posexplode(split_lines(text)).alias("line_no", "line")
    )
    return lines.withColumn("line_no", col("line_no") + 1)


def fixed(value: Column | str, digits: int) -> Column:
    """Format a number with ``digits`` decimal places, or as ``n/a`` if it is null."""
    return when(isnotnull(value), format_string(f"%.{digits}f", value)).otherwise("n/a")


def markdown_row(*cells: Column) -> Column:
    """Format a Markdown table row, escaping pipes and replacing line breaks with spaces."""
    texts = [coalesce(cell.cast("string"), lit("n/a")) for cell in cells]
    escaped = [
        replace(translate(text, "\r\n", "  "), lit("|"), lit("\\|")) for text in texts
    ]
    return concat(lit("| "), concat_ws(" | ", *escaped), lit(" |"))


def markdown_header(*titles: str) -> Column:
    return lit(f"| {' | '.join(titles)} |\n|{'---|' * len(titles)}")
