"""Load modes and options."""

from dataclasses import dataclass

from yearbook.schemas import API, FILE

ALL = "all"
SINGLE = "single"
MODES = (ALL, API, FILE, SINGLE)


@dataclass(frozen=True)
class LoadOptions:
    """Options that control a load.

    Attributes:
        mode: Load ``all`` sources, only ``api`` or ``csv`` sources, or the ``single`` source matching ``selector``.
        selector: A resource ID, category or file name. API sources are matched first, each type in configured order.
        only_category: Load only sources with exactly this category. Ignored in single mode.
        since_year: Keep only facts from this year onward, and facts without a year. 0 disables the filter.
        limit: Keep only the first N facts per source, after the year filter. 0 means no limit.
        stop_on_failure: Stop at the first failed source instead of continuing with the rest.
        use_checkpoints: Resume API sources from their saved offsets and save new ones.
    """

    mode: str = ALL
    selector: str | None = None
    only_category: str | None = None
    since_year: int = 0
    limit: int = 0
    stop_on_failure: bool = False
    use_checkpoints: bool = True

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"Unknown mode {self.mode!r}; choose one of {', '.join(MODES)}"
            )
        if self.mode == SINGLE and not self.selector:
            raise ValueError("Single mode needs a selector")
        if self.limit < 0:
            raise ValueError(f"The limit must not be negative, got {self.limit}")

    @property
    def moves_checkpoints(self) -> bool:
        """Whether the load advances checkpoints. Partial loads must not, or skipped facts would never be loaded."""
        return self.use_checkpoints and not self.since_year and not self.limit
