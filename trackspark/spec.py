"""Column roles and settings shared by the track operators."""

from __future__ import annotations

from dataclasses import dataclass

# Great-circle radius of the Earth, in kilometres, used for all forecast errors.
EARTH_RADIUS_KM = 6371.0

# Label given to a missing or blank category value.
UNKNOWN_CATEGORY = "UNK"

# Chunk key given to rows without a time; larger than any real chunk so such rows sort last.
NULL_TIME_CHUNK = 1 << 40


@dataclass(frozen=True)
class TrackSpec:
    """Names and settings for one kind of track table.

    The defaults describe a storm-track observation table: one row per observation, keyed by
    ``sid``, ordered by ``time`` then ``obs_id``.
    """

    key: str = "sid"
    time: str = "time"
    tiebreak: str = "obs_id"
    lat: str = "lat"
    lon: str = "lon"
    numerics: tuple[str, ...] = ("lat", "lon", "wind", "pres", "dist2land")
    category: str = "basin"
    targets: tuple[str, str] = ("delta_lat", "delta_lon")
    n_in: int = 10
    n_out: int = 1
    lat_range: tuple[float, float] = (-90.0, 90.0)
    lon_range: tuple[float, float] = (-180.0, 180.0)
    # Width, in seconds, of the time chunks that a track's line is collected from.
    chunk_seconds: int = 86400
    # A track with more rows than this is cut into small chunks, which spread over several tasks.
    chunk_rows: int = 4096
    # Rows per block when cutting windows; each block is one bounded group of a track.
    block_rows: int = 1024
    # Leave out the last valid window of each track, as the original pipeline does.
    keep_last: bool = False
    # Longitudes go round the globe: a track that crosses the dateline goes on past 180 degrees.
    circular: bool = False

    def __post_init__(self) -> None:
        if self.n_out != 1:
            raise ValueError("only one-step-ahead targets are supported (n_out must be 1)")
        if self.n_in < 1:
            raise ValueError("n_in must be positive")
        if self.block_rows < self.n_in:
            raise ValueError("block_rows must be at least n_in")
        if self.chunk_seconds < 1:
            raise ValueError("chunk_seconds must be positive")

    @property
    def feature_names(self) -> tuple[str, ...]:
        return tuple(f"num__{c}" for c in self.numerics)


DEFAULT_SPEC = TrackSpec()
