"""Fields of JSON text as column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that ends with the closing brace of an object (white space after it allowed).
_ENDS_AS_OBJECT = r"\}\s*$"


def json_field(c: Column | str, path: str) -> Column:
    """Text at ``path`` (such as ``$.project._id``) of a JSON object, decoded.

    NULL when the text is NULL, is not one JSON object (cut off, or with text before or after
    it), lacks the path, or holds JSON null there. Nested values come back as JSON text.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(_ENDS_AS_OBJECT), F.get_json_object(c, path))
