"""Pipeline run configuration."""

from __future__ import annotations

from dataclasses import dataclass

DEFAULT_SEED = 42


@dataclass(frozen=True)
class YearWindow:
    """An inclusive range of grant years."""

    first: int = 2020
    last: int = 2024

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the year window {self} is empty")

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"

    def years(self) -> range:
        """Return the years in the window in ascending order."""
        return range(self.first, self.last + 1)


DEFAULT_WINDOW = YearWindow()


@dataclass(frozen=True)
class Settings:
    """Configuration for the clean step.

    Attributes:
        window: Grant years to keep.
        max_patents: Patent count above which each year is downsampled to an equal quota, which
            flattens the yearly trend. ``None`` disables sampling.
        real_inventors: Read inventors from their feeds instead of generating synthetic ones.
        real_companies: Read companies from their feeds instead of generating synthetic ones.
        classifications: Build the technology classification table.
        synthetic_inventors: Number of synthetic inventors.
        synthetic_companies: Number of synthetic companies.
        seed: Random seed for sampling and synthetic data generation.
    """

    window: YearWindow = DEFAULT_WINDOW
    max_patents: int | None = None
    real_inventors: bool = False
    real_companies: bool = False
    classifications: bool = True
    synthetic_inventors: int = 5_000
    synthetic_companies: int = 800
    seed: int = DEFAULT_SEED


DEFAULT_SETTINGS = Settings()
PREVIEW_SETTINGS = Settings(max_patents=100_000)
REAL_DATA_SETTINGS = Settings(real_inventors=True, real_companies=True)
