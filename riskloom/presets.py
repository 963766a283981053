"""The basic and extended presets for preprocessing a visit export for training."""

from dataclasses import dataclass, replace

SEED = 42
TARGET = "target_2yr"

# The target column for each prediction horizon, in years.
HORIZON_TARGETS = {1: "target_1yr", 2: "target_2yr", 3: "target_3yr", 5: "target_5yr"}


@dataclass(frozen=True)
class Preset:
    """Feature selection and preprocessing settings.

    Every column except `row_id`, the target and those in `dropped` is a feature. Names are matched
    case-insensitively, as in Spark, and listed names missing from the input are ignored.

    Attributes:
        dropped: Identifiers, diagnoses and other outcomes, which would leak the label.
        categorical: Features that are never scaled.
        data_driven: Drop sparse features, impute missing values with medians and leave low-cardinality
            features unscaled. If false, all features are kept and missing values are filled with 0.
        neighbor_search: Neighbour search strategy for oversampling; a key in `oversampling.NEIGHBOR_SEARCHES`.
    """

    name: str
    dropped: tuple[str, ...]
    categorical: tuple[str, ...]
    data_driven: bool
    target: str = TARGET
    neighbor_search: str = "exact"

    def drops(self, column: str) -> bool:
        return column.lower() in {name.lower() for name in self.dropped}

    def names_categorical(self, column: str) -> bool:
        return column.lower() in {name.lower() for name in self.categorical}

    def features(self, columns: list[str]) -> list[str]:
        """Return the feature columns, in input order."""
        reserved = {"row_id", self.target.lower()}
        return [
            name
            for name in columns
            if name.lower() not in reserved and not self.drops(name)
        ]

    def predicting(self, target: str) -> "Preset":
        """Return a copy of this preset for a different target; the previous target becomes a dropped column."""
        dropped = tuple(
            name
            for name in (*self.dropped, self.target)
            if name.lower() != target.lower()
        )
        return replace(self, target=target, dropped=dropped)


# For the core export: drop identifiers and other outcomes, and treat two features as categorical.
BASIC = Preset(
    name="basic",
    dropped=(
        "rid",
        "viscode",
        "examdate",
        "diagnosis",
        "target_1yr",
        "target_3yr",
        "target_5yr",
    ),
    categorical=("ptgender", "apoe4_count"),
    data_driven=False,
)

# The wide export also has a second visit code, a dementia flag and more categorical demographics.
# It has too many features for an exact neighbour search to scale.
EXTENDED = Preset(
    name="extended",
    dropped=(
        "rid",
        "viscode",
        "viscode_x",
        "viscode_y",
        "examdate",
        "diagnosis",
        "ad_binary",
        "target_1yr",
        "target_3yr",
        "target_5yr",
    ),
    categorical=("ptgender", "apoe4", "apoe4_count", "ptraccat", "ptethcat", "ptmarry"),
    data_driven=True,
    neighbor_search="projections",
)

PRESETS = {preset.name: preset for preset in (BASIC, EXTENDED)}
