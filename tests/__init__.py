"""Test suite for snapfold."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
