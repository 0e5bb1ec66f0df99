"""Reading the shop sources and writing layers, facts and the mart."""

from marginscope.sources.io import (
    SOURCE_FILES,
    load_source,
    load_sources,
    preview,
    publish_mart,
    write_fact,
    write_layer,
)

__all__ = [
    "SOURCE_FILES",
    "load_source",
    "load_sources",
    "preview",
    "publish_mart",
    "write_fact",
    "write_layer",
]
