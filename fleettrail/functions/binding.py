"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize a slow expression builder so that a stream builds the expression only once.

    Arguments must be column names or other hashable values. Expressions are cached per
    SparkContext because they live in that context's JVM.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def array_to_struct(array: Column, names: Iterable[str]) -> Column:
    """Convert an array to a struct with the given field names; return null for a null array."""

    def build_struct(items: Column) -> Column:
        fields = (items[index].alias(name) for index, name in enumerate(names))
        return F.when(items.isNotNull(), F.struct(*fields))

    return let(array, build_struct)


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters read the column instead of recomputing it."""
    return df.select("*", F.explode(F.array(value)).alias(name))
