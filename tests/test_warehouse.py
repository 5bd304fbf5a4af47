"""Tests for warehouse load output and validation."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pitchside.sources.database import Database
from pitchside.sources.tables import read_table


@pytest.mark.parametrize(
    ("given", "missing"),
    # The URLs and username are placeholders; no connection is opened.
    [
        ((None,), "url"),
        (("jdbc:postgresql://db.invalid/football",), "user, password"),
        (("jdbc:derby://db.invalid/x", "u"), "password"),
    ],
)
def test_missing_connection_settings_fail_fast(given, missing):
    with pytest.raises(ValueError, match=f"settings: {missing}"):
        Database(*given)
