"""Extract the main text of web pages by classifying blocks with a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer

from pitwall.llm.crf import LabelledSequence, ChainCrf
from pitwall.llm.html_blocks import TextBlock, extract_text_blocks
from pitwall.llm.tables import bounded_sample
from pitwall.llm.tasks import per_text

_BLOCKS_PER_SEQUENCE = 64
_SENTENCE_ENDS = (".", "!", "?", ":", '"', "”", "»", "。")
_SECTIONING_TAGS = frozenset("article aside footer header main nav section".split())
# Sample weight for the augmented copy of each page, which has its sectioning markup removed.
_PLAIN_VIEW_WEIGHT = 0.3
_SEQUENCES_SCHEMA = "array<struct<features: array<array<string>>, labels: array<boolean>, weight: double>>"
_SEQUENCES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "features": pa.list_(pa.list_(pa.string())),
            "labels": pa.list_(pa.bool_()),
            "weight": pa.float64(),
        }
    )
)


def train_extractor(
    pages: DataFrame, max_pages: int = 400, max_sequences: int = 2000
) -> ChainCrf:
    """Train on the labelled pages in a sample of at most ``max_pages``, sampled by ``page_id``.

    Labels come from manual ``data-main-text`` annotations, falling back to ``article`` or ``main``
    elements. Pages are split into sequences of 64 blocks, and at most ``max_sequences`` are used.
    The hand-labelled pages bundled with this package are upweighted to match the total weight of
    those sequences, so the model is usable even if no input page is labelled.
    """

    def build_sequences(htmls: list[str]) -> pa.Array:
        return pa.array(
            [list(map(vars, iter_labelled_sequences(html))) for html in htmls],
            _SEQUENCES_ARROW_TYPE,
        )

    sample_df = bounded_sample(
        pages.select("page_id", "html"), max_pages, ["page_id"], pages.count()
    )
    sequences_df = sample_df.select(
        inline_outer(per_text(build_sequences, "html", _SEQUENCES_SCHEMA))
    ).dropna()
    sampled = [
        LabelledSequence(**row)
        for row in sequences_df.limit(max_sequences).toArrow().to_pylist()
    ]

    page_files = sorted(
        (files(__package__) / "labelled_pages").iterdir(), key=lambda file: file.name
    )
    bundled = [
        seq
        for file in page_files
        for seq in iter_labelled_sequences(file.read_text("utf-8"))
    ]
    scale = max(_total_weight(sampled) / _total_weight(bundled), 1.0)
    return ChainCrf.fit(
        sampled
        + [
            LabelledSequence(seq.features, seq.labels, seq.weight * scale)
            for seq in bundled
        ]
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks classified as main content, in page order.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Scripts, styles, controls and hidden elements are always excluded. Ties
    between label sequences are broken in favour of dropping the later blocks.

    Null or empty HTML gives an empty string. Long, malformed or truncated pages are parsed in full.
    Rows are processed independently, so duplicates get identical results and empty input gives
    empty output. An existing ``text`` column is overwritten; all other columns are preserved,
    including nulls.
    """

    def extract(htmls: list[str]) -> pa.Array:
        return pa.array([extract_page_text(html, model) for html in htmls], pa.string())

    return pages.withColumn("text", per_text(extract, "html", "string"))


def extract_page_text(html: str, model: ChainCrf) -> str:
    """Extract the main text of a single page. See ``extract_main_text`` for details."""
    blocks = extract_text_blocks(html)
    labels = model.decode(extract_block_features(blocks))
    return "\n\n".join(
        block.text for block, is_main in zip(blocks, labels, strict=True) if is_main
    )


def extract_block_features(blocks: list[TextBlock]) -> list[list[str]]:
    """Build features for each block from its ancestors and text.

    Every feature is crossed with the block's zone: a short line is a weak signal inside an
    ``article``, but a strong one on a page without such markup.
    """
    zones = {block.context.zone for block in blocks}
    page_zone = (
        "content" if "content" in zones else "likely" if "likely" in zones else "plain"
    )
    features, headline_seen = [], False
    for position, block in enumerate(blocks):
        context = block.context
        zone = (
            f"{context.zone}/{page_zone}"
            if context.zone in ("plain", "likely")
            else context.zone
        )
        headline_seen |= context.block == "h1"
        base_features = [
            "zone",
            f"tag={context.block}",
            f"heading={block.is_heading}",
            f"words={min((block.text.count(' ') + 1).bit_length(), 7)}",
            f"links={round(3 * block.link_share)}",
            f"sentence={block.text.endswith(_SENTENCE_ENDS)}",
            f"rights={'©' in block.text}",
            f"after_headline={headline_seen}",
            f"edge={position in (0, len(blocks) - 1) and len(blocks) > 1}",
        ]
        ancestors = sorted(context.ancestors - {"html", "body", "div", context.block})
        features.append(
            [
                f"{zone} {name}"
                for name in (*base_features, *map("in={}".format, ancestors))
            ]
        )
    return features


def iter_labelled_sequences(html: str) -> Iterator[LabelledSequence]:
    """Yield a page's training sequences, or nothing if the page is unlabelled."""
    blocks = extract_text_blocks(html)
    labels = [block.context.labelled for block in blocks]
    if not any(labels):
        if not any(block.context.zone == "content" for block in blocks):
            return
        zones = [block.context.zone for block in blocks]
        pairs = zip(blocks, zones, strict=True)
        labels = [
            zone == "content" or zone == "lead" and block.is_heading
            for block, zone in pairs
        ]
    for view, weight in (
        (blocks, 1.0),
        (list(map(_plain, blocks)), _PLAIN_VIEW_WEIGHT),
    ):
        features = extract_block_features(view)
        for start in range(0, len(view), _BLOCKS_PER_SEQUENCE):
            chunk = slice(start, start + _BLOCKS_PER_SEQUENCE)
            yield LabelledSequence(features[chunk], labels[chunk], weight)


def _plain(block: TextBlock) -> TextBlock:
    """Return a copy of the block with its zone reset and sectioning tags treated as ``div``."""
    context = block.context
    tag = "div" if context.block in _SECTIONING_TAGS else context.block
    ancestors = context.ancestors - _SECTIONING_TAGS
    return block._replace(
        context=context._replace(block=tag, ancestors=ancestors, zone="plain")
    )


def _total_weight(sequences: list[LabelledSequence]) -> float:
    return sum(seq.weight * len(seq.labels) for seq in sequences)
