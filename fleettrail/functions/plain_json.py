"""The quick way to read JSON that has exactly the shape which well-behaved producers write.

`from_json` with a struct schema is several times faster than `strict_json`, but lenient: it
misses names in another letter case, takes numbers for strings and overlooks trailing text. None
of that can happen in *plain* text, which has no white space between its tokens, only expected
names, and no scalars but strings and nulls. A `Shape` proves text plain with one regular
expression. Readers send whatever fails that proof through `strict_json` instead.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleettrail.functions.binding import ColumnOrName, to_column


class Shape(NamedTuple):
    """A regular expression for a JSON value, and the type as which such a value is read."""

    pattern: str
    sql_type: str

    def fits(self, text: ColumnOrName) -> Column:
        return to_column(text).rlike(rf"\A{self.pattern}\z")

    def read(self, text: ColumnOrName) -> Column:
        """The value of a text that `fits`. Of repeated names, the last counts."""
        return F.from_json(text, self.sql_type)


STRING = Shape(r'"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u\p{XDigit}{4}))*+"', "string")
OPTIONAL_STRING = Shape(rf"(?:{STRING.pattern}|null)", "string")


def object_shape(fields: Mapping[str, Shape]) -> Shape:
    """An object with any of these fields, in any order, and no others."""
    names_by_value: dict[str, list[str]] = {}
    for name, shape in fields.items():
        names_by_value.setdefault(shape.pattern, []).append(name)
    members = (
        f'"(?:{"|".join(names)})":{value}' for value, names in names_by_value.items()
    )
    columns = ",".join(f"`{name}`:{shape.sql_type}" for name, shape in fields.items())
    return Shape(
        _delimited_list_pattern("{", "|".join(members), "}"), f"struct<{columns}>"
    )


def array_shape(element: Shape) -> Shape:
    return Shape(
        _delimited_list_pattern("[", element.pattern, "]"), f"array<{element.sql_type}>"
    )


def flat_object_shape(sql_type: str) -> Shape:
    """An object of strings and nulls under any names, to be read as `sql_type`."""
    return Shape(
        _delimited_list_pattern(
            "{", f"{STRING.pattern}:{OPTIONAL_STRING.pattern}", "}"
        ),
        sql_type,
    )


def _delimited_list_pattern(opening: str, item: str, closing: str) -> str:
    """Items between brackets, each followed by a comma and another item, or by the end."""
    return rf"\{opening}(?:(?:{item})(?:,(?!\{closing})|(?=\{closing})))*+\{closing}"
