"""Main text extraction from web pages using shallow features (Kohlschütter et al., WSDM 2010).

A page is parsed into a flat list of text blocks. A decision tree classifies each block as content
or boilerplate from the word count and link density of the block and its two neighbours. These
features cannot distinguish a long reader comment from a paragraph, or a one-word paragraph from a
button, so the tree may also use markup features. It is trained with Spark ML and applied as a
column expression, without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.page_blocks import BLOCK_TYPE, extract_text_blocks
from moodwire.workspace import ScratchTables

SEPARATOR = "\n\n"
MAX_DEPTH = 8
MIN_LEAF_BLOCKS = 30

_NEIGHBOUR_FEATURES = ("words", "link_density")
_BLOCK_ONLY_FEATURES = [
    name for name in BLOCK_TYPE.names if name not in ("text", *_NEIGHBOUR_FEATURES)
]


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Leaves are True for content and False for boilerplate."""

    feature: str
    threshold: float
    up_to: "Tree"
    above: "Tree"


Tree = SplitNode | bool


def train_tree(
    labelled_pages: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_leaf_blocks: int = MIN_LEAF_BLOCKS,
) -> Tree:
    """Train a tree on pages (`html`), labelling blocks found in their main `text` as content."""
    content = F.split(F.coalesce("text", F.lit("")), SEPARATOR).alias("content")
    parsed_df = labelled_pages.select(
        extract_text_blocks(F.col("html")).alias("blocks"), content
    )
    blocks_df = parsed_df.select("*", F.posexplode("blocks").alias("place", "block"))
    features = _extract_features(F.col("blocks"), F.col("place"))
    training_df = blocks_df.select(
        F.array_contains("content", F.col("block.text")).cast("double").alias("label"),
        array_to_vector(F.array(*features.values())).alias("features"),
    )
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf_blocks,
        impurity="entropy",
        seed=0,
    )
    with ScratchTables(labelled_pages.sparkSession) as scratch:
        training_df = scratch.store(training_df, "labelled-blocks")
        if training_df.isEmpty():
            raise ValueError("the labelled pages have no text to learn from")
        debug_string = classifier.fit(training_df).toDebugString
    return _parse_tree(iter(debug_string.splitlines()[1:]), list(features))


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return each page's `page_id` and `url`, the main `text` of its `html`, and its `n_chars`.

    Content blocks are joined in page order, separated by a blank line. Null, empty and textless
    pages yield an empty string, and malformed HTML is parsed leniently. Each input row produces one
    output row, regardless of its id and url.
    """

    def is_content(_: Column, position: Column) -> Column:
        return _evaluate_tree(tree, _extract_features(F.col("blocks"), position))

    parsed_df = pages.select(
        "page_id", "url", extract_text_blocks(F.col("html")).alias("blocks")
    )
    text = F.array_join(F.filter("blocks", is_content)["text"], SEPARATOR)
    extracted_df = parsed_df.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_features(blocks: Column, position: Column) -> dict[str, Column]:
    """Build the feature columns for the block at `position`; missing neighbours default to 0."""

    def get_feature(offset: int, name: str) -> Column:
        return F.coalesce(
            F.get(blocks, position + offset)[name].cast("double"), F.lit(0.0)
        )

    offsets = {"": 0, "previous_": -1, "next_": 1}
    shallow_features = {
        prefix + name: get_feature(offsets[prefix], name)
        for prefix in offsets
        for name in _NEIGHBOUR_FEATURES
    }
    return shallow_features | {
        name: get_feature(0, name) for name in _BLOCK_ONLY_FEATURES
    }


def _evaluate_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_left_branch = features[tree.feature] <= tree.threshold
    return F.when(is_left_branch, _evaluate_tree(tree.up_to, features)).otherwise(
        _evaluate_tree(tree.above, features)
    )


def _parse_tree(lines: Iterator[str], feature_names: list[str]) -> Tree:
    """Parse a tree from a model's `toDebugString`, the only way PySpark exposes its nodes."""
    line = next(line for line in lines if "Else" not in line)
    if split := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        branches = _parse_tree(lines, feature_names), _parse_tree(lines, feature_names)
        return SplitNode(feature_names[int(split[1])], float(split[2]), *branches)
    return line.strip() == "Predict: 1.0"
