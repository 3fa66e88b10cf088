"""A linear-chain conditional random field (CRF) that labels page blocks as main text or boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from loadlens.errors import EmptyTrainingSetError
from loadlens.llm.common import chains
from loadlens.llm.common.learning import Adam
from loadlens.llm.extraction.blocks import ARTICLE, Block, Element, extract_leaf_blocks

EPOCHS = 80
LEARNING_RATE = 0.4
PENALTY = 3e-5

_OTHER, _MAIN = range(2)
_CONTAINERS = frozenset(
    ["", "article", "aside", "body", "div", "form", "html", "main", "section", "td"]
)
_MAX_ANCESTOR_DEPTH = 6
# Boilerplate phrases commonly found around an article.
_BOILERPLATE_PATTERN = re.compile(
    "©|all rights reserved|cookies|privacy policy|terms of use|advertisement|sponsored|subscribe"
    "|sign in|log in|read more|leave a reply|posted by"
)


@dataclass(frozen=True)
class Extractor:
    """A trained CRF: feature weights for the main text label, and label transition scores."""

    weights: Mapping[str, float]
    transitions: np.ndarray

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        """Return the main text of each page, one block per line, using Viterbi decoding."""
        blocks = [extract_leaf_blocks(page) for page in pages]
        texts = [""] * len(pages)
        for batch, lengths in _batch_by_length(blocks):
            emissions = np.zeros((lengths.max(), 2, len(batch)))
            for column, page_idx in enumerate(batch):
                scores = [
                    self._score(features)
                    for features in block_features(blocks[page_idx])
                ]
                emissions[: len(scores), _MAIN, column] = scores
            lattice = chains.viterbi_forward(emissions, self.transitions)
            paths = chains.viterbi_backtrack(lattice, self.transitions, lengths)
            for page_idx, labels in zip(batch, paths.T.tolist(), strict=True):
                labelled_blocks = zip(blocks[page_idx], labels, strict=False)
                texts[page_idx] = "\n".join(
                    block.text for block, label in labelled_blocks if label == _MAIN
                )
        return texts

    def _score(self, features: Sequence[str]) -> float:
        return sum([self.weights.get(name, 0.0) for name in features])


def train_extractor(examples: Sequence[tuple[str, str]]) -> Extractor:
    """Fit the CRF by maximum likelihood on ``(html, main_text)`` pairs, with one block per line of text."""
    pages = [extract_leaf_blocks(page) for page, _ in examples]
    features = [block_features(blocks) for blocks in pages]
    feature_names = sorted(
        {name for page in features for block in page for name in block}
    )
    if not feature_names:
        raise EmptyTrainingSetError(["html", "text"])
    feature_index = {name: i for i, name in enumerate(feature_names)}

    batches = []
    for batch, lengths in _batch_by_length(pages):
        design_matrix = np.zeros(
            (lengths.max(), len(batch), len(feature_names)), np.float32
        )
        labels = np.zeros(design_matrix.shape[:2], np.intp)
        for column, page_idx in enumerate(batch):
            target_lines = {
                " ".join(line.split()) for line in examples[page_idx][1].split("\n")
            }
            for step, block in enumerate(pages[page_idx]):
                design_matrix[
                    step,
                    column,
                    [feature_index[name] for name in features[page_idx][step]],
                ] = 1
                labels[step, column] = _MAIN if block.text in target_lines else _OTHER
        batches.append((design_matrix, labels, lengths))

    weights = np.zeros(len(feature_names), np.float32)
    transitions = np.zeros((2, 2))
    optimiser = Adam([weights, transitions])
    n_blocks = sum(map(len, pages))
    for epoch in range(EPOCHS):
        weight_grad = PENALTY * weights
        transition_grad = PENALTY * transitions
        for design_matrix, labels, lengths in batches:
            scores = design_matrix @ weights
            emissions = np.stack([np.zeros_like(scores), scores], axis=1)
            emission_grad, batch_transition_grad = chains.loss_gradients(
                emissions, transitions, labels, lengths
            )
            weight_grad += (
                np.tensordot(emission_grad[:, _MAIN].astype(np.float32), design_matrix)
                / n_blocks
            )
            transition_grad += batch_transition_grad / n_blocks
        # Normalize the gradient: its magnitude shrinks quickly, which would otherwise stall the updates.
        grad_norm = np.linalg.norm(weight_grad) + np.linalg.norm(transition_grad)
        optimiser.step(
            [weight_grad / grad_norm, transition_grad / grad_norm],
            LEARNING_RATE * (1 - epoch / EPOCHS),
        )
    return Extractor(
        dict(zip(feature_names, weights.tolist(), strict=True)), transitions
    )


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Return each block's feature names, derived from its ancestors, text and position in the page."""
    containers = [_find_containers(block.element) for block in blocks]
    has_article = any(block.element.region == ARTICLE for block in blocks)
    has_article_tag = any(
        block.element.region == ARTICLE and ARTICLE in block.element.tags
        for block in blocks
    )
    # The core is the container with the most non-link text, among those the markup doesn't rule out.
    container_scores = Counter()
    for block, ancestors in zip(blocks, containers, strict=True):
        is_candidate = block.element.region == (ARTICLE if has_article else None)
        if (
            ancestors
            and is_candidate
            and (ARTICLE in block.element.tags) == has_article_tag
        ):
            container_scores[ancestors[0]] += len(block.text) * (1 - block.link_share)
    core = max(container_scores, key=container_scores.get, default=None)

    features = []
    for block, ancestors in zip(blocks, containers, strict=True):
        element = block.element
        position = (
            "within"
            if core in ancestors
            else "beside" if core and core.block in ancestors[:2] else "apart"
        )
        names = [
            f"tag:{element.tag}",
            f"core:{position}",
            f"innermost:{element.region}:{has_article}",
        ]
        names += [f"in:{tag}" for tag in sorted(element.tags)]
        names += [f"region:{region}" for region in sorted(element.regions)]
        if has_article_tag and ARTICLE not in element.tags:
            names.append("outside_article_tag")
        if element.region not in (None, ARTICLE):
            names.append(
                "title_of_article"
                if element.tag == "h1" and ARTICLE in element.regions
                else "aside"
            )
        features.append(names + _text_features(block))
    return features


def _text_features(block: Block) -> list[str]:
    text = block.text
    size_bin = min((text.count(" ") + 1).bit_length(), 6)
    names = [
        f"words:{size_bin}",
        f"links:{round(3 * block.link_share)}",
        f"sentence:{text[-1] in '.!?。'}",
    ]
    if (
        size_bin < 6
        and block.element.region != ARTICLE
        and _BOILERPLATE_PATTERN.search(text.lower())
    ):
        names.append("small_print")
    return names


def _find_containers(element: Element | None) -> list[Element]:
    """Return a block's nearest enclosing elements that could contain a whole article, innermost first."""
    containers = []
    for _ in range(_MAX_ANCESTOR_DEPTH):
        if element is None:
            break
        if element.tag in _CONTAINERS:
            containers.append(element)
        element = element.block
    return containers


def _batch_by_length(
    pages: Sequence[Sequence[Block]],
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Yield ``(indices, lengths)`` batches of non-empty pages, bucketed so padding at most doubles a batch."""
    non_empty_indices = sorted(
        (i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i])
    )
    for _, group in groupby(
        non_empty_indices, key=lambda i: len(pages[i]).bit_length()
    ):
        batch = list(group)
        yield batch, np.array([len(pages[i]) for i in batch])
