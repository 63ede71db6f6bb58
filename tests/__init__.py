"""Tests for duebook."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
