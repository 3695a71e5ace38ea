"""Feature extraction for the block labeller: hashed tag paths, hashed words and numeric features per block."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rootward.llm.html_blocks import Block
from rootward.llm.words import WordSpans

PATH_SLOTS = 2**17
WORD_SLOTS = 2**13
MEASURES = 16


@dataclass(frozen=True)
class SlotBags:
    """One bag of hash slots per block, stored as a flat array plus the size of each bag."""

    slots: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, bags: Sequence[Sequence[int]]) -> SlotBags:
        return cls(
            np.fromiter(chain.from_iterable(bags), np.int32),
            np.fromiter(map(len, bags), np.int64),
        )


@dataclass(frozen=True)
class BlockFeatures:
    """Concatenated block features for a batch of pages. ``lengths`` holds the number of blocks per page.

    Tag paths are delta-encoded: ``gained`` and ``lost`` hold the slots added and removed since the previous block.
    This captures every ancestor while processing each element only once, even with deep nesting.
    """

    lengths: np.ndarray
    gained: SlotBags
    lost: SlotBags
    words: SlotBags
    measures: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[list[Block]]) -> BlockFeatures:
        """Extract features from a batch of pages. Every page must have at least one block."""
        blocks = list(chain.from_iterable(pages))
        added, removed = zip(*chain.from_iterable(map(_diff_tag_paths, pages)))
        words = WordSpans.of(
            pc.ascii_lower(
                pa.array([block.text for block in blocks], pa.large_string())
            )
        )
        return cls(
            np.array([len(page) for page in pages]),
            SlotBags.of(added),
            SlotBags.of(removed),
            SlotBags((words.hashes() % WORD_SLOTS).astype(np.int32), words.counts),
            np.concatenate([_compute_numeric_features(page) for page in pages]),
        )


def _diff_tag_paths(page: list[Block]) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the slots added and removed at each block. A name shared by several ancestors counts once.

    Elements that enclose the headline or the whole page hash to separate slots because their names mean something
    different: a form there is just a wrapper, and ``comments`` only indicates that the page has comments.
    """
    common_depth = min((block.fork for block in page[1:]), default=0)
    wrappers = page[0].element.path_below(0)[:common_depth]
    wrappers += next(
        (
            block.element.path_below(0)
            for block in reversed(page)
            if block.element.tag == "h1"
        ),
        [],
    )
    wrapper_ids = {element.number for element in wrappers}
    active_slots = set()
    block_slots = frozenset()
    nearest_slots = frozenset()
    # One entry for the root and each open element: (slots it introduced, slots of the nearest names at or above it).
    stack = [(frozenset(), nearest_slots)]
    for block in page:
        added = []
        removed = [
            slot for new_slots, _ in stack[block.fork + 1 :] for slot in new_slots
        ]
        del stack[block.fork + 1 :]
        active_slots.difference_update(removed)
        for element in block.element.path_below(block.fork):
            kind = "around" if element.number in wrapper_ids else "in"
            new_slots = _slots(kind, (element.tag, *element.names)) - active_slots
            stack.append(
                (new_slots, _slots(f"near {kind}", element.names) or stack[-1][1])
            )
            active_slots |= new_slots
            added += new_slots
        if stack[-1][1] is not nearest_slots:
            removed += nearest_slots
            added += (nearest_slots := stack[-1][1])
        removed += block_slots
        parent = block.element.parent or block.element
        added += (
            block_slots := _slots(
                "own",
                (f"at {block.element.tag}", f"under {parent.tag}", *block.opening),
            )
        )
        yield added, removed


@lru_cache(maxsize=8192)
def _slots(kind: str, names: tuple[str, ...]) -> frozenset[int]:
    return frozenset(crc32(f"{kind} {name}".encode()) % PATH_SLOTS for name in names)


def _compute_numeric_features(page: list[Block]) -> np.ndarray:
    """Compute length, link density, punctuation and position features for each block.

    Positions are relative to neighbouring blocks, the headline and the sibling group with the most non-link text.
    """
    chars, link_chars, depth, fork_depth, parent_id, is_headline, is_sentence = (
        np.array(
            [
                (
                    len(block.text),
                    block.link_chars,
                    block.element.depth,
                    block.fork,
                    (block.element.parent or block.element).number,
                    block.element.tag == "h1",
                    block.text[-1] in '.!?。"”',
                )
                for block in page
            ]
        ).T
    )
    link_density = np.minimum(link_chars / chars, 1)
    non_link_chars = chars * (1 - link_density)
    sibling_chars = np.bincount(parent_id, non_link_chars)[parent_id]
    main_text_index = np.argmax(sibling_chars)
    headline_index = (
        np.flatnonzero(is_headline)[-1] if is_headline.any() else main_text_index
    )
    block_index = np.arange(len(page))
    features = (
        np.minimum(np.log(chars), 7) / 3 - 1,
        link_density,
        is_sentence,
        np.minimum(depth - fork_depth, 4) / 2,
        np.minimum(np.append(0, depth[:-1]) - fork_depth, 4) / 2,
        np.minimum(depth - np.append(fork_depth[1:], 0), 4) / 2,
        np.minimum(np.log(np.bincount(parent_id)[parent_id]), 3) / 2,
        sibling_chars / (non_link_chars.sum() + 1),
        parent_id == parent_id[main_text_index],
        _compute_ancestor_distances(main_text_index, depth, fork_depth),
        np.clip(depth - depth[main_text_index], -4, 4) / 2,
        block_index >= main_text_index,
        np.full(len(page), is_headline.any()),
        _compute_ancestor_distances(headline_index, depth, fork_depth),
        np.clip(depth - depth[headline_index], -4, 4) / 2,
        block_index >= headline_index,
    )
    return np.array(features, np.float32).T


def _compute_ancestor_distances(
    anchor: int, depth: np.ndarray, fork_depth: np.ndarray
) -> np.ndarray:
    """Return the clipped and scaled distance from the anchor block to its lowest common ancestor with each block."""
    before = np.minimum.accumulate(fork_depth[anchor:0:-1])[::-1]
    after = np.minimum.accumulate(fork_depth[anchor + 1 :])
    return (
        np.minimum(depth[anchor] - np.concatenate([before, depth[[anchor]], after]), 5)
        / 2
    )
