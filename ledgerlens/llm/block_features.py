"""Feature extraction for page blocks: tag paths, hashed bag-of-words and layout features."""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from ledgerlens.llm.arrays import lengths_to_sequence_ids
from ledgerlens.llm.html_blocks import Page
from ledgerlens.llm.tag_paths import TAG_TO_REGION, PATH_BITS, encode_tag_paths
from ledgerlens.llm.words import PUNCTUATION_AND_SPACE, split_words

WORD_BUCKETS = 32
N_LAYOUT_FEATURES = 17
N_FEATURES = len(PATH_BITS) + N_LAYOUT_FEATURES + WORD_BUCKETS


def _find_shared_containers(page: Page) -> list[tuple[int, int, int]]:
    """Return each block's nearest multi-block container, its depth, and the number of wrappers in between."""
    block_counts = Counter(block.element for block in page.blocks)
    for index in range(len(page.elements) - 1, 0, -1):
        block_counts[page.elements[index].parent] += block_counts[index]
    locations = [(0, 0, 0)]
    for index, element in enumerate(page.elements[1:], 1):
        container, depth, n_wrappers = locations[element.parent]
        is_container = (
            element.tag in ("div", "section", "td", "body")
            or element.tag in TAG_TO_REGION
        )
        is_shared = is_container and block_counts[index] > 1
        locations.append(
            (index, depth + 1, 0)
            if is_shared
            else (container, depth, n_wrappers + is_container)
        )
    return [locations[block.element] for block in page.blocks]


def _layout_features(page: Page) -> Iterator[tuple[float, ...]]:
    """Yield `N_LAYOUT_FEATURES` values in [0, 1] per block, covering text length, link density and DOM position."""
    locations = _find_shared_containers(page)
    prose_chars = Counter()
    link_chars = Counter()
    block_counts = Counter()
    containers_with_title = set()
    for block, (container, _, _) in zip(page.blocks, locations, strict=True):
        prose_chars[container] += len(block.text) - block.link_chars
        link_chars[container] += block.link_chars
        block_counts[container] += 1
    max_container_chars = max(prose_chars.values(), default=0) or 1
    max_block_chars = (
        max((len(block.text) - block.link_chars for block in page.blocks), default=0)
        or 1
    )
    sentinel = (-1, 0, 0)
    for block, loc, prev_loc, next_loc in zip(
        page.blocks, locations, [sentinel, *locations], [*locations[1:], sentinel]
    ):
        (container, depth, n_wrappers), block_prose_chars = (
            loc,
            len(block.text) - block.link_chars,
        )
        if page.elements[block.element].tag == "h1":
            containers_with_title.add(container)
        yield (
            min(len(block.text).bit_length() / 12, 1),
            block.link_chars / len(block.text),
            block.text[-1] in ".!?。",
            "©" in block.text,
            block_prose_chars / max_block_chars,
            block_prose_chars / max_container_chars,
            prose_chars[container] / max_container_chars,
            prose_chars[container] == max_container_chars,
            link_chars[container] / (link_chars[container] + prose_chars[container]),
            1 / block_counts[container],
            container in containers_with_title,
            n_wrappers > 0,
            loc == prev_loc,
            container == prev_loc[0],
            container == next_loc[0],
            depth > prev_loc[1],
            depth < prev_loc[1],
        )


def extract_block_features(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with one row of `N_FEATURES` values in [0, 255] for each block in ``pages``."""
    bytes_per_path = (len(PATH_BITS) + 7) // 8
    packed = b"".join(
        path.to_bytes(bytes_per_path, "little")
        for page in pages
        for path in encode_tag_paths(page)
    )
    path_features = np.unpackbits(
        np.frombuffer(packed, np.uint8).reshape(-1, bytes_per_path),
        1,
        len(PATH_BITS),
        "little",
    )
    layout_features = np.array(
        [row for page in pages for row in _layout_features(page)], np.float32
    ).reshape(-1, N_LAYOUT_FEATURES)

    words = split_words(
        [block.text.encode() for page in pages for block in page.blocks],
        PUNCTUATION_AND_SPACE,
    )
    flat_indices = (
        lengths_to_sequence_ids(words.lengths) * WORD_BUCKETS
        + (words.hashes() % WORD_BUCKETS).astype(np.int64)[words.ids]
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(path_features) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    word_features = 255 * bucket_counts // (words.lengths[:, None] + 4)
    return np.hstack(
        [
            255 * path_features,
            (255 * layout_features).astype(np.uint8),
            word_features.astype(np.uint8),
        ]
    )
