"""Double exponential (Holt) smoothing of each city's mean temperature."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import READING_KEY
from skyledger.sources.tables import Tables


def smooth(
    readings: DataFrame, level_gain: float = 0.3, trend_gain: float = 0.1
) -> DataFrame:
    """Return the level and one-step forecast for each non-null mean. A gap counts as one step.

    Each step depends on the previous result, which window functions cannot express. Spark shuffles
    and sorts the rows, then streams them in batches without collecting them. The recurrence is
    linear, so each batch is a prefix scan with a logarithmic number of vectorized steps.
    """
    gains = np.array([level_gain, level_gain * trend_gain])
    transition = np.array([[1.0, 1.0], [0.0, 1.0]]) - gains[:, None]

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_city, last_state = None, np.zeros(2)
        for batch in batches:
            cities, means = (batch[name].to_numpy() for name in ("city_id", "mean"))
            is_first = np.r_[cities[0] != last_city, cities[1:] != cities[:-1]]
            states = np.where(is_first, [[1.0], [0.0]], gains[:, None]) * means
            if not is_first[0]:
                states[:, 0] += transition @ last_state
            lag, transition_power = 1, transition
            while (is_same_city := cities[lag:] == cities[:-lag]).any():
                states[:, lag:] += is_same_city * (transition_power @ states[:, :-lag])
                lag = 2 * lag
                transition_power = transition_power @ transition_power
            last_city, last_state = cities[-1], states[:, -1]
            yield (
                batch.drop_columns("mean")
                .append_column("level_c", pa.array(states[0]))
                .append_column("next_c", pa.array(states[0] + states[1]))
            )

    return (
        readings.filter("temp_mean_c IS NOT NULL")
        .selectExpr(*READING_KEY, "double(temp_mean_c) AS mean")
        .repartition("city_id")
        .sortWithinPartitions(READING_KEY)
        .mapInArrow(
            smooth_partition,
            "city_id bigint, reading_date date, level_c double, next_c double",
        )
    )


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature level and forecast, with less lag than a moving average."""
    return smooth(Tables(spark, data_dir).readings)
