"""Pad reports to a fixed set of labels, regardless of which ones appear in the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from venuelens.sources.tables import create_small_df


def fill_missing_labels(
    report: DataFrame,
    label_col: str,
    labels: Sequence[str] | Sequence[int],
    zeros: Sequence[str],
) -> DataFrame:
    """Add a row for each missing label, with 0 in the ``zeros`` columns and null elsewhere."""
    labels_df = create_small_df(
        report.sparkSession, zip(labels), report.select(label_col).schema
    )
    return labels_df.join(report, label_col, "left").fillna(0, list(zeros))
