"""Test fixtures (defined in conftest_shared so other suites can reuse them)."""

from conftest_shared import data_root, duck, sf_mid, sf_small, spark

__all__ = ["data_root", "duck", "sf_mid", "sf_small", "spark"]
