"""One refresh of every dashboard dataset for a slicer state.

The dashboard has four cards and four visuals that all see the same
slicers (game names and a creation-time period).  The sliced reviews are
computed once, persisted, and each dataset is written to its own folder;
the job returns an index of what it wrote.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import reports
from revlens.session import checked_broadcast


def refresh_dashboard(
    reviews: DataFrame,
    games: DataFrame,
    names: Sequence[str] | None,
    lo: datetime | None,
    hi: datetime | None,
    out_dir: str,
) -> DataFrame:
    """Write the cards, the monthly trend, the label distribution, the
    playtime scatter and the up-vote matrix for the slicer state; return
    ``dataset, path, rows`` for each.  Without names all reviews count, those of no game
    included; without a period those of no date too."""
    spark = reviews.sparkSession
    chosen, sliced = games, reviews.drop("review_text")
    if names is not None:
        chosen = games.where(F.col("game_name").isin(list(names)))
        sliced = sliced.join(checked_broadcast(chosen.select("appid")), "appid", "left_semi")
    if lo is not None or hi is not None:
        sliced = reports.of_period(sliced, lo, hi)
    sliced = sliced.persist(StorageLevel.MEMORY_AND_DISK)
    datasets = {
        "kpi_cards": reports.kpi_cards(sliced),
        "monthly_sentiment": reports.monthly_sentiment(sliced, chosen),
        "label_distribution": reports.label_distribution(sliced, chosen),
        "playtime_scatter": reports.playtime_scatter(sliced, chosen),
        "upvote_matrix": reports.upvote_matrix(sliced, chosen),
    }
    index = []
    try:
        for name, df in datasets.items():
            path = os.path.join(out_dir, name)
            df.write.mode("errorifexists").parquet(path)
            index.append((name, path, spark.read.parquet(path).count()))
    finally:
        sliced.unpersist()
    return spark.createDataFrame(index, "dataset string, path string, rows bigint")
