"""Input file states, and the validation check that prevents invalid files from being loaded."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# UNREADABLE means an incomplete read: the file was truncated after listing, or Spark treats its name as hidden.
OK = "ok"
MISSING = "missing"
EMPTY = "empty"
MALFORMED = "malformed"
UNREADABLE = "unreadable"
# A file that matches no feed is listed but not read.
UNASSIGNED = "unassigned"
# Files in these states contain data that a load would drop.
DATA_LOSS_STATES = (MALFORMED, UNREADABLE)
INVALID_STATES = (MISSING, EMPTY, *DATA_LOSS_STATES)

_MAX_REPORTED_FILES = 1000


class InvalidFilesError(ValueError):
    """Raised for invalid input files. The message lists the first 1,000; ``damaged`` holds the status of all of them."""

    def __init__(self, message: str, invalid_df: DataFrame) -> None:
        super().__init__(message)
        self.damaged = invalid_df


def raise_on_invalid_files(
    file_status_df: DataFrame, states: Collection[str] = INVALID_STATES
) -> None:
    """Raise ``InvalidFilesError`` if any file is in one of the given ``states``."""
    invalid_df = file_status_df.filter(F.col("state").isin(*states))
    if (
        errors := invalid_df.orderBy("path")
        .select(F.concat_ws(": ", "path", "state", "fault"))
        .take(_MAX_REPORTED_FILES)
    ):
        lines = [
            f"Nothing was loaded, because {invalid_df.count()} of the files are damaged:",
            *[row[0] for row in errors],
        ]
        raise InvalidFilesError("\n  ".join(lines), invalid_df)
