"""Size threshold overrides that let small corpora exercise the code paths for large corpora."""

import pytest

_LIMIT_OVERRIDES = {
    "frames.BROADCAST_BYTES": -1,
    "collocations.BUCKET_BYTES": 3000,
    "collocations.MAX_FILTER_BYTES": 256,
    "conversations.SEGMENT_TURNS": 3,
    "embedding_duplicates.TILE_VECTORS": (10, 40),
    "fingerprints.RECORDS_PER_BUCKET": 500,
    "near_duplicates.BLOCK_DOCUMENTS": 6,
    "passages.MAX_COPIES": 3,
    "passages.BLOCK_SYMBOLS": 40,
    "passages.CROWDED_BLOCK_SYMBOLS": 7,
    "repeated_words.MAX_BROADCAST_SHARDS": 3,
    "repeated_words.READER_BYTES_PER_SALT": 300,
    "decontamination.LOT_BYTES": 2500,
    "sharding.RANGE_BYTES": 3000,
    "vector_search.TREE_VECTORS": 150,
    "vector_search.BLOCK_QUERIES": 20,
    "vector_search.BLOCK_COMPONENTS": 1000,
}


@pytest.fixture(params=["small", "as if large"])
def any_size(request, configure, monkeypatch):
    if request.param != "small":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
        for name, value in _LIMIT_OVERRIDES.items():
            monkeypatch.setattr(f"aquifold.llm.{name}", value)
