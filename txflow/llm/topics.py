"""A coarse topic and a token count for texts that come without them, in SQL functions alone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    element_at,
    lit,
    lower,
    size,
    split,
    transform,
)

DEFAULT_TOPIC = "general"

# Words that point to a topic.
TOPIC_KEYWORDS = {
    "commerce": "buy cart checkout discount invoice order price sale shipping",
    "computing": "api compiler database function password server software token",
    "law": "contract copyright court license licensed plaintiff rights statute",
    "science": "equation experiment hypothesis molecule protein theorem",
}


def tokenize(text: Column) -> Column:
    """The lower-cased words of a text, separated by white space and ASCII punctuation."""
    return array_remove(split(lower(text), r"[ \p{Cntrl}\p{Punct}]+"), "")


def classify_topic(
    words: Column, keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> Column:
    """The topic with the most distinct keywords among the words, the first on ties, or general."""
    lists = {topic: lit(listed.split()) for topic, listed in keywords.items()}

    def best(found: Column) -> Column:
        hits = [lit(0), *(size(array_intersect(found, own)) for own in lists.values())]
        place = array_position(array(*hits), array_max(array(*hits)))
        return element_at(lit([DEFAULT_TOPIC, *lists]), place.cast("int"))

    # The one-element array binds the result of the only pass over the words to a name.
    found = array_intersect(words, split(lit(" ".join(keywords.values())), r"\s+"))
    return transform(array(found), best)[0]
