"""DartMinHash: weighted minwise signatures from darts thrown at the elements of a set.

Every element owns a region as long as its weight. Darts are thrown at it in order of rank,
by a random process seeded with the element, so that two sets that share a region see the
same darts there. A signature coordinate keeps the earliest dart that names it. The chance
that two sets agree in a coordinate is their weighted Jaccard similarity, and the work is the
size of the set plus a number of darts that depends on the signature alone."""

from __future__ import annotations

import numpy as np

from meteolake.llm.text_arrays import mix

UNIT = 2.0**-53


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Values above 0 and up to 1."""
    return ((seeds >> np.uint64(11)).astype(np.float64) + 1) * UNIT


def _throw(signature, rank_of, doc, element, weight, limit, coordinates) -> None:
    """Throw all darts of rank up to `limit` and keep the earliest of each coordinate.

    An element's region is cut at 1, 2, 4, ...: every part has its own darts, as many per
    unit of rank as it is long, and those that land beyond the weight miss."""
    part = 0
    while len(element):
        begin, length = (0.0, 1.0) if part == 0 else (2.0 ** (part - 1), 2.0 ** (part - 1))
        seed = mix(element + np.uint64((part + 1) * 0xD1342543DE82EF95 % 2**64))
        rank, row = np.zeros(len(element)), np.arange(len(element))
        while len(row):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(_uniform(seed)) / length
            near = rank <= limit[doc[row]]
            seed, rank, row = seed[near], rank[near], row[near]
            place = begin + length * _uniform(mix(seed ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
            hit = np.flatnonzero(place <= weight[row])
            dart = mix(seed[hit] ^ np.uint64(0x5851F42D4C957F2D))
            slot = doc[row[hit]] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
            order = np.argsort(-rank[hit], kind="stable")  # of equal slots, the last written stays
            slot, dart, thrown = slot[order], dart[order], rank[hit][order]
            better = thrown < rank_of[slot]
            signature[slot[better]], rank_of[slot[better]] = dart[better], thrown[better]
        more = weight > begin + length
        doc, element, weight = doc[more], element[more], weight[more]
        part += 1


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int, coordinates: int) -> np.ndarray:
    """A row of `coordinates` dart ids per document; a document without elements has zeros.

    `doc`, `element` (64-bit hashes, distinct in a document) and `weight` (above 0) describe
    the elements of all documents."""
    signature = np.zeros(docs * coordinates, np.uint64)
    rank_of = np.full(docs * coordinates, np.inf)
    total = np.bincount(doc, weight, docs)
    # So many darts leave a coordinate empty in few documents; those get more. Limits are
    # powers of two only to keep the doubling below exact.
    darts = coordinates * (np.log(coordinates) + 3)
    limit = np.where(total > 0, 2.0 ** np.ceil(np.log2(darts / np.maximum(total, UNIT))), 0)
    todo = np.ones(len(doc), bool)
    while todo.any():
        _throw(signature, rank_of, doc[todo], element[todo], weight[todo], limit, coordinates)
        empty = np.isinf(rank_of.reshape(docs, coordinates)).any(axis=1)
        limit[empty] *= 2
        todo = empty[doc]
    return signature.reshape(docs, coordinates)
