"""Writing report results."""

from __future__ import annotations

from pyspark.sql import DataFrame

FORMATS = ("csv", "parquet", "json")


def export_report(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    labels: tuple[str, ...] | None = None,
    single_file: bool = False,
) -> None:
    """Write a report, replacing the previous run at ``path``.

    ``labels`` renames the columns to the headers people read. CSV output
    carries a header row. ``single_file`` gathers the rows into one file,
    which suits the small mailed sheets; large reports keep their
    partitioning.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported report format {fmt!r}; use one of {FORMATS}")
    out = df.toDF(*labels) if labels else df
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        # Text is written as it is: blanks stay, and quotes are doubled.
        writer = writer.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
    writer.format(fmt).save(path)
