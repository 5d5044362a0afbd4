"""Tests for the reference SQL definitions that query results must match."""

from __future__ import annotations

import pytest

from kerbline.definitions import load_sql_definition


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        load_sql_definition("no_such_query")
