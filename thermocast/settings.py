"""Fixed settings of the indoor-temperature model.

Every rule that turns raw readings into model input, and every choice made
while training, is a value here rather than a literal in code.  The settings
are saved beside a trained model and read back when it scores, so a model is
always applied with the bounds and period edges it was trained with.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text layout of a measurement time: wall-clock minute, no zone.
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm"

# Temperatures (degrees Celsius) that map to 0 and 1 after scaling.
LOWER_BOUND = -40.0
UPPER_BOUND = 44.0

# Hours at which day parts 2, 3 and 4 begin: 0-5 -> 1, 6-9 -> 2, 10-19 -> 3, 20-23 -> 4.
PERIOD_EDGES = (6, 10, 20)

LABEL = "norm_indoor"
FEATURES = ("week_day", "day_period", "norm_outdoor")

# Candidate tree depths and boosting rounds tried during tuning.
DEPTH_GRID = (2, 5)
ROUNDS_GRID = (10, 100)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("period_edges", T.ArrayType(T.IntegerType())),
        T.StructField("time_pattern", T.StringType()),
        T.StructField("train_fraction", T.DoubleType()),
        T.StructField("split_seed", T.LongType()),
        T.StructField("max_categories", T.IntegerType()),
        T.StructField("num_folds", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
    ]
)


@dataclass(frozen=True)
class ModelSettings:
    """Scaling, calendar, split and tuning choices of one model."""

    lower_bound: float = LOWER_BOUND
    upper_bound: float = UPPER_BOUND
    period_edges: tuple[int, ...] = PERIOD_EDGES
    time_pattern: str = TIME_PATTERN
    train_fraction: float = 0.7
    split_seed: int = 42
    max_categories: int = 7
    num_folds: int = 3
    label: str = LABEL
    features: tuple[str, ...] = FEATURES
    depth_grid: tuple[int, ...] = field(default=DEPTH_GRID, compare=False)
    rounds_grid: tuple[int, ...] = field(default=ROUNDS_GRID, compare=False)
    step_size: float = field(default=0.1, compare=False)

    @property
    def span(self) -> float:
        return self.upper_bound - self.lower_bound

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The settings as the one-row table stored beside a model."""
        values = asdict(self)
        row = tuple(
            list(values[f.name]) if isinstance(values[f.name], tuple) else values[f.name]
            for f in SETTINGS_SCHEMA.fields
        )
        return spark.createDataFrame([row], SETTINGS_SCHEMA)

    @classmethod
    def from_row(cls, row) -> "ModelSettings":
        d = row.asDict()
        return cls(
            lower_bound=float(d["lower_bound"]),
            upper_bound=float(d["upper_bound"]),
            period_edges=tuple(int(x) for x in d["period_edges"]),
            time_pattern=d["time_pattern"],
            train_fraction=float(d["train_fraction"]),
            split_seed=int(d["split_seed"]),
            max_categories=int(d["max_categories"]),
            num_folds=int(d["num_folds"]),
            label=d["label"],
            features=tuple(d["features"]),
        )


DEFAULT_SETTINGS = ModelSettings()
