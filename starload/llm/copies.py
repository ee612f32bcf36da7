"""Detect exact duplicate documents so that more expensive steps process each distinct text only once."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.arrays import HashGroups
from starload.llm.blocks import Block, BlockStore
from starload.llm.parcels import Records

# Sentinel for a null doc_id, chosen so that nulls sort last.
NO_ID = np.iinfo(np.int64).max

_REQUEST_BYTES = 40


def doc_ids(block: Block) -> np.ndarray:
    """Return a block's document IDs, with nulls replaced by ``NO_ID``."""
    return block.rows["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()


def find_exact_duplicates(corpus: BlockStore) -> DataFrame:
    """Find exact duplicates and return the replies consumed by ``DuplicateInfo``.

    Texts are compared by the first 128 bits of their SHA-256 hash. Null is treated as an empty string.
    """
    return corpus.ask(
        _build_duplicate_requests,
        _build_duplicate_replies,
        size=_REQUEST_BYTES * corpus.row_count,
    )


class DuplicateInfo:
    """Exact-duplicate group metadata for each document in a block.

    Attributes:
        text_id: Unique ID of the group of documents with the same text.
        count: Number of documents in the group, including this one.
        first_id: Minimum doc_id in the group.
        leads: Whether this document is the group's single representative, which has the minimum doc_id.
    """

    def __init__(self, block: Block, replies: Records) -> None:
        groups = HashGroups(*_hash_texts(block))
        self.text_id = groups.spread(replies["text_id"])
        self.count = groups.spread(replies["count"])
        self.first_id = groups.spread(replies["first_id"])
        self.leads = groups.spread(replies["leads"]) & groups.first_among(
            doc_ids(block) == self.first_id
        )


def _hash_texts(block: Block) -> np.ndarray:
    texts = block.rows["text"].cast(pa.large_binary()).to_pylist()
    digests = b"".join(hashlib.sha256(text or b"").digest()[:16] for text in texts)
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def _build_duplicate_requests(block: Block) -> Records:
    key, check = _hash_texts(block)
    groups = HashGroups(key, check)
    first_id = groups.min(doc_ids(block))
    return {
        "key": groups.hashes,
        "check": check[groups.firsts],
        "count": groups.sizes,
        "first_id": first_id,
    }


def _build_duplicate_replies(questions: Records) -> Records:
    groups = HashGroups(questions["key"], questions["check"])
    first_id = groups.spread(groups.min(questions["first_id"]))
    return {
        "text_id": questions["bucket"].view(np.int64)
        + groups.spread(np.arange(len(groups))),
        "count": groups.spread(groups.sum(questions["count"])),
        "first_id": first_id,
        "leads": groups.first_among(questions["first_id"] == first_id),
    }
