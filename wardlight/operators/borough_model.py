"""Predict a request's borough from its coordinates and ZIP code.

The model counts labelled requests per borough in grid cells of several sizes and in each ZIP code.
As in naive Bayes, the prediction is the borough with the largest product of smoothed counts over
the areas containing the request. Small cells dominate where they have training examples, and larger
ones act as a fallback. Training is a single aggregation and prediction needs no shuffle.

Rows must have a numeric ``longitude`` and ``latitude`` within the state. This limits the model to
under half a million areas, regardless of the number of requests, so it is safe to broadcast.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.city import BOROUGHS, LATITUDE_RANGE, LONGITUDE_RANGE
from wardlight.functions.text import lookup_name

# In degrees. The largest cell covers the state, so every request matches some training examples.
CELL_SIZES = (0.01, 0.03, 0.1, 10.0)
_SMOOTHING = 0.05
_CELLS_PER_AXIS = 1_000


def fit_borough_model(train_df: DataFrame, label_column: str) -> DataFrame:
    """Return ``(area, votes)``, where ``votes`` holds the area's training example count per borough."""
    votes = F.array(
        *(F.count_if(F.col(label_column) == borough) for borough in BOROUGHS)
    )
    return (
        train_df.select(label_column, F.explode(F.array(*_area_keys())).alias("area"))
        .groupBy("area")
        .agg(votes.alias("votes"))
    )


def predict_borough(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_borough``: a borough seen in training, or null if there were none."""
    area_keys = _area_keys()
    vote_columns = [f"_votes_{index}" for index in range(len(area_keys))]
    for name, area_key in zip(vote_columns, area_keys, strict=True):
        votes = F.broadcast(model.toDF("_area", name))
        requests = requests.withColumn("_area", area_key).join(votes, "_area", "left")

    def score_borough(index: int) -> Column:
        counts = (
            F.expr(f"coalesce({name}[{index}], 0)") + _SMOOTHING
            for name in vote_columns
        )
        return reduce(operator.mul, counts)

    best_index = F.array_position("_scores", F.array_max("_scores")).cast("int") - 1
    has_votes = F.coalesce(*vote_columns).isNotNull()
    return (
        requests.withColumn(
            "_scores", F.array(*map(score_borough, range(len(BOROUGHS))))
        )
        .withColumn(
            "predicted_borough", F.when(has_votes, lookup_name(BOROUGHS, best_index))
        )
        .drop("_area", "_scores", *vote_columns)
    )


def _area_keys() -> list[Column]:
    """Build numeric keys for a request's ZIP code and its grid cell at each size, in disjoint ranges."""
    keys = [F.regexp_substr("incident_zip", F.lit(r"\A\d{1,5}")).cast("bigint")]
    for level, cell_size in enumerate(CELL_SIZES, start=1):
        cell_x = F.floor((F.col("longitude") - LONGITUDE_RANGE[0]) / cell_size)
        cell_y = F.floor((F.col("latitude") - LATITUDE_RANGE[0]) / cell_size)
        keys.append((level * _CELLS_PER_AXIS + cell_x) * _CELLS_PER_AXIS + cell_y)
    return keys
