"""Run tests with both default and lowered size limits to exercise the large-scale query plans."""

from __future__ import annotations

import pytest
