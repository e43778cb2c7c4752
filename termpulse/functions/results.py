"""The wire format of rating results.

A result is a JSON object with keys in this order: name, displayName,
sentiment, occurence (the wire spelling), image and, when known, retweets.
Strings are escaped by Spark's JSON writer, so quotes and non-ASCII names
survive a round trip. A null field is left out of the object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def result_struct(
    term_id: str = "term_id",
    display_name: str = "display_name",
    rating: str = "rating",
    mentions: str = "mentions",
    image_url: str = "image_url",
    retweets: str | None = None,
) -> Column:
    fields = [
        F.col(term_id).alias("name"),
        F.col(display_name).alias("displayName"),
        F.col(rating).cast("double").alias("sentiment"),
        F.col(mentions).cast("bigint").alias("occurence"),
        F.col(image_url).alias("image"),
    ]
    if retweets is not None:
        fields.append(F.col(retweets).cast("int").alias("retweets"))
    return F.struct(*fields)


def result_json(**names: str) -> Column:
    """One result as a JSON object."""
    return F.to_json(result_struct(**names))


def result_json_line(**names: str) -> Column:
    """One result wrapped in a one-element JSON array, the console form."""
    return F.to_json(F.array(result_struct(**names)))
