"""Package file names.

A package of one run is written into one flat folder:

* DATA  ``{interface}.{created}.{period}.{retry}.{batch}.{file_id}.{region}.DATA.gz``
* VAL   the same stem ending ``.VAL``, holding ``{DATA name}\\t{bytes}\\t{rows}\\r\\n``
* CHECK ``{interface}.{created}.{period}.{retry}.000.000.{region}.CHECK``,
  holding ``{interface}\\r\\n``

``created`` is the run's creation date ``yyyyMMdd``; ``retry`` has at least two
digits and ``file_id`` at least three (padding widens, never truncates).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed parts of every package name: batch number, province (region) code,
# and the batch/file fields of the CHECK marker.
BATCH = "001"
REGION = "841"
CHECK_BATCH_FILE = "000.000"

DATA_SUFFIX = ".DATA.gz"
VAL_SUFFIX = ".VAL"
CHECK_SUFFIX = ".CHECK"

# Codec name -> DATA file suffix; the suffix follows the codec.
CODEC_SUFFIX = {
    "gzip": ".gz",
    "none": "",
    "bzip2": ".bz2",
    "deflate": ".deflate",
    "lz4": ".lz4",
    "snappy": ".snappy",
}


@dataclass(frozen=True)
class RunName:
    """The fields shared by every file name of one run."""

    interface: str
    created: str
    period: str
    retry: int
    batch: str = BATCH
    region: str = REGION

    @property
    def retry_text(self) -> str:
        return f"{self.retry:02d}"

    @property
    def run_stem(self) -> str:
        return f"{self.interface}.{self.created}.{self.period}.{self.retry_text}"

    def data_stem(self, file_id: int) -> str:
        return f"{self.run_stem}.{self.batch}.{file_id:03d}.{self.region}"

    def data_name(self, file_id: int, codec: str = "gzip") -> str:
        return f"{self.data_stem(file_id)}.DATA{CODEC_SUFFIX[codec]}"

    def val_name(self, file_id: int) -> str:
        return f"{self.data_stem(file_id)}{VAL_SUFFIX}"

    @property
    def check_name(self) -> str:
        return f"{self.run_stem}.{CHECK_BATCH_FILE}.{self.region}{CHECK_SUFFIX}"


def padded(number: Column, width: int) -> Column:
    """A number as text of at least ``width`` digits (never truncated); NULL stays NULL.

    ``format_string`` alone would print a NULL argument as the text ``null``.
    """
    return F.when(number.isNotNull(), F.format_string(f"%0{width}d", number))


def retry_text(retry: Column) -> Column:
    """Retry number as text of at least two digits."""
    return padded(retry, 2)


def check_name_col(interface: Column, created: Column, period: Column, retry: Column) -> Column:
    """CHECK file name from its fields; NULL when any field is NULL."""
    return F.concat(
        interface, F.lit("."), created, F.lit("."), period, F.lit("."), retry_text(retry),
        F.lit(f".{CHECK_BATCH_FILE}.{REGION}{CHECK_SUFFIX}"),
    )


def data_name_col(interface: Column, created: Column, period: Column, retry: Column, file_id: Column) -> Column:
    """DATA file name from its fields."""
    return F.concat(
        interface, F.lit("."), created, F.lit("."), period, F.lit("."), retry_text(retry),
        F.lit(f".{BATCH}."), padded(file_id, 3), F.lit(f".{REGION}{DATA_SUFFIX}"),
    )


def file_name_of(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def dir_of(path: Column) -> Column:
    """The part of a path before its last ``/``."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def kind_of(file_name: Column) -> Column:
    """DATA, VAL or CHECK by suffix (case as written); NULL for anything else."""
    return (
        F.when(file_name.endswith(DATA_SUFFIX), F.lit("DATA"))
        .when(file_name.endswith(VAL_SUFFIX), F.lit("VAL"))
        .when(file_name.endswith(CHECK_SUFFIX), F.lit("CHECK"))
    )


def phase_of(kind: Column) -> Column:
    """Delivery order: DATA first, then VAL, then CHECK."""
    return F.when(kind == "DATA", 1).when(kind == "VAL", 2).when(kind == "CHECK", 3).cast("int")


def stem_of(file_name: Column, kind: Column) -> Column:
    """The file name without its DATA, VAL or CHECK suffix."""
    return (
        F.when(kind == "DATA", F.regexp_replace(file_name, r"\.DATA\.gz$", ""))
        .when(kind == "VAL", F.regexp_replace(file_name, r"\.VAL$", ""))
        .when(kind == "CHECK", F.regexp_replace(file_name, r"\.CHECK$", ""))
    )


def stem_fields(stem: Column) -> dict[str, Column]:
    """Split a stem into its interface and the six dot-separated fields after it.

    The interface is everything before the last six fields, so interface names
    may themselves contain dots.
    """
    parts = F.split(stem, r"\.")
    n = F.size(parts)
    interface = F.when(n >= 7, F.array_join(F.slice(parts, F.lit(1), n - 6), "."))

    def field(k: int) -> Column:
        # the k-th (0-based) of the six trailing fields
        return F.when(n >= 7, F.element_at(parts, n - 5 + k))

    return {
        "interface": interface,
        "created": field(0),
        "period": field(1),
        "retry": field(2),
        "batch": field(3),
        "file_id": field(4),
        "region": field(5),
    }


def run_of(stem: Column) -> Column:
    """``interface.created.period.retry`` of a stem: what all files of one package have in common."""
    return F.regexp_replace(stem, r"(\.[^.]*){3}$", "")


def folder_text(value: str) -> str:
    """A value as letters and digits, safe in a folder name on any file system; see :func:`folder_text_col`."""
    return value.encode("utf-8").hex().upper()


def folder_text_col(value: Column) -> Column:
    return F.hex(value.cast("binary"))
