"""Configuration parameters and defaults for all jobs."""

from collections.abc import Iterable
from dataclasses import dataclass


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` if ``condition`` is false, so invalid arguments fail before any Spark work starts."""
    if not condition:
        raise ValueError(message)


def normalise_cutoffs(cutoffs: int | Iterable[int]) -> tuple[int, ...]:
    """Return one or more count cutoffs as a sorted, deduplicated tuple."""
    values = tuple(sorted({cutoffs} if isinstance(cutoffs, int) else set(cutoffs)))
    require(
        bool(values) and values[0] >= 0, "give at least one cutoff, and none below 0"
    )
    return values


@dataclass(frozen=True)
class MergeParams:
    """Thresholds for detecting mate overlap and resolving mismatched bases by quality."""

    min_overlap: int = 30
    max_mismatches: int = 5
    max_mismatch_pct: int = 20
    poor_quality: int = 14
    confident_quality: int = 30

    def __post_init__(self) -> None:
        require(self.min_overlap >= 1, "mates must overlap by at least one base")
        require(
            self.poor_quality < self.confident_quality,
            "a poor base cannot also be confident",
        )


@dataclass(frozen=True)
class QualityParams:
    """Thresholds for the read quality filter."""

    min_length: int = 15
    min_quality: int = 15
    max_poor_pct: int = 40
    max_n: int = 5


@dataclass(frozen=True)
class SearchParams:
    """Flank matching tolerances: maximum errors per base and minimum overlap at the end of a read."""

    error_rate: float = 0.1
    min_overlap: int = 3

    def __post_init__(self) -> None:
        require(
            0 <= self.error_rate < 1,
            "the flank error rate must be at least 0 and below 1",
        )
        require(self.min_overlap >= 1, "a cut-off flank must keep at least one letter")


@dataclass(frozen=True)
class LengthRange:
    """Inclusive range of valid barcode lengths."""

    shortest: int = 20
    longest: int = 60

    def __post_init__(self) -> None:
        require(
            1 <= self.shortest <= self.longest,
            "barcode lengths need 1 <= shortest <= longest",
        )


@dataclass(frozen=True)
class CorrectionParams:
    """Error correction settings: minimum centroid read count, maximum edit distance and assumed error rate."""

    min_centroid: int = 2
    max_edits: int = 3
    error_rate: float = 0.1

    def __post_init__(self) -> None:
        require(self.max_edits >= 0, "the edit limit cannot be negative")
        require(self.error_rate >= 0, "the correction error rate cannot be negative")


@dataclass(frozen=True)
class ClusterParams:
    """Clustering settings: maximum Hamming distance and the z-test that prevents merging abundant neighbours."""

    max_distance: int = 2
    error_rate: float = 0.02
    z_score: float = 5.0

    def __post_init__(self) -> None:
        require(self.max_distance >= 1, "the cluster distance must be at least 1")
        require(
            0 < self.error_rate < 1, "the cluster error rate must lie between 0 and 1"
        )
        require(self.z_score >= 0, "the z-score cannot be negative")


@dataclass(frozen=True)
class RunParams:
    """Configuration for a pipeline run from reads to frequencies.

    To keep barcodes seen only once, set both ``cutoffs`` and ``correction.min_centroid`` to 1.
    Merged pairs are always quality-filtered; single-end reads only if ``filter_single_reads`` is set.
    ``export_reads`` also writes the merged reads and barcodes as sequence files, compressed if ``gzip_exports`` is set.
    """

    paired: bool = True
    correct: bool = True
    cutoffs: int | tuple[int, ...] = 2
    trim_poly_g: bool = False
    filter_single_reads: bool = False
    plain_bases_only: bool = False
    export_reads: bool = False
    gzip_exports: bool = False
    merge: MergeParams = MergeParams()
    quality: QualityParams = QualityParams()
    search: SearchParams = SearchParams()
    lengths: LengthRange = LengthRange()
    correction: CorrectionParams = CorrectionParams()

    def __post_init__(self) -> None:
        object.__setattr__(self, "cutoffs", normalise_cutoffs(self.cutoffs))
