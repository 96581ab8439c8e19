"""Context managers for overriding Spark session config and injecting job failures in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from tillshift.sources.files import Location


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject and expect a job failure once `table`'s files are written, just before or after the commit."""
    original_create_text = Location.create_text

    def create_text_with_failure(location: Location, text: str) -> None:
        is_target = f"/{table}/" in str(location)
        if after_commit or not is_target:
            original_create_text(location, text)
        if is_target:
            raise RuntimeError("stopped for the test")

    with patch.object(Location, "create_text", create_text_with_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
