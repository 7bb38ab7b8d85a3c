"""Defaults shared by the jobs."""

from dataclasses import dataclass

# Days of demand that an order should cover.
HORIZON_DAYS = 7


@dataclass(frozen=True)
class ModelSettings:
    """Random forest hyperparameters and holdout fraction for the demand model."""

    trees: int = 50
    seed: int = 42
    test_share: float = 0.2
    max_depth: int = 6
    max_bins: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie strictly between 0 and 1, not {self.test_share}"
            )
        if self.trees < 1:
            raise ValueError(f"a forest needs at least one tree, not {self.trees}")


DEFAULT_MODEL = ModelSettings()
