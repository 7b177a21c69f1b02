"""Zero-shot scoring with a pretrained entailment model that runs on the executors.

Each label is turned into a hypothesis about the text, and labels are ranked by their entailment
logits (Yin, Hay and Roth, EMNLP 2019). The model directory is a standard ONNX export of a natural
language inference (NLI) classifier: `model.onnx`, `tokenizer.json`, `config.json`.
"""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from moodwire.operators.scorers import ModelScorer

# The standard hypothesis template for zero-shot classification.
HYPOTHESIS_TEMPLATE = "This example is {}."


def build_entailment_scorer(
    spark: SparkSession, model_dir: str, template: str = HYPOTHESIS_TEMPLATE
) -> ModelScorer:
    """Distribute the model from shared storage once per executor, and return a scorer using it."""
    model_dir = model_dir.rstrip("/")
    spark.sparkContext.addFile(model_dir, recursive=True)
    dir_name = os.path.basename(model_dir)
    return ModelScorer(lambda: EntailmentModel.load(SparkFiles.get(dir_name), template))


@dataclass(frozen=True)
class EntailmentModel:
    """Computes each label's entailment logit without truncating the input text.

    Text longer than the model's `max_tokens` is split into chunks, and the logits are averaged,
    weighted by chunk length.
    """

    session: Any
    tokenizer: Any
    entailment_index: int
    max_tokens: int
    pad_id: int = 0
    template: str = HYPOTHESIS_TEMPLATE
    pairs_per_run: int = 16

    @classmethod
    def load(
        cls, model_dir: str, template: str = HYPOTHESIS_TEMPLATE
    ) -> "EntailmentModel":
        """Load an exported model, limiting inference threads to the current task's cores."""
        import onnxruntime
        import tokenizers

        with open(os.path.join(model_dir, "config.json"), encoding="utf-8") as file:
            config = json.load(file)
        label_to_index = {
            name.lower(): int(index) for index, name in config["id2label"].items()
        }
        tokenizer = tokenizers.Tokenizer.from_file(
            os.path.join(model_dir, "tokenizer.json")
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        options = onnxruntime.SessionOptions()
        task_context = TaskContext.get()
        options.intra_op_num_threads = task_context.cpus() if task_context else 1
        return cls(
            onnxruntime.InferenceSession(
                os.path.join(model_dir, "model.onnx"), options
            ),
            tokenizer,
            label_to_index["entailment"],
            # Some models reserve the first two position embeddings.
            config["max_position_embeddings"] - 2,
            config.get("pad_token_id") or 0,
            template,
        )

    def __call__(self, texts: list[str], labels: list[str]) -> np.ndarray:
        hypotheses = [self._encode(self.template.format(label)) for label in labels]
        reserved_tokens = max(
            map(len, hypotheses)
        ) + self.tokenizer.num_special_tokens_to_add(True)
        if reserved_tokens >= self.max_tokens:
            raise ValueError("a label leaves no room for the text")
        chunk_size = self.max_tokens - reserved_tokens
        return np.stack([self._score(text, hypotheses, chunk_size) for text in texts])

    def _score(
        self, text: str, hypotheses: Sequence[Any], chunk_size: int
    ) -> np.ndarray:
        premise_ids = self._encode(text).ids
        chunks = [
            premise_ids[start : start + chunk_size]
            for start in range(0, len(premise_ids) or 1, chunk_size)
        ]
        pair_templates = [self._frame(hypothesis) for hypothesis in hypotheses]
        pairs = [
            (pair_template, chunk)
            for chunk in chunks
            for pair_template in pair_templates
        ]
        batch_logits = [
            self._run(pairs[start : start + self.pairs_per_run])
            for start in range(0, len(pairs), self.pairs_per_run)
        ]
        chunk_logits = np.concatenate(batch_logits).reshape(
            len(chunks), len(hypotheses)
        )
        return np.average(
            chunk_logits, axis=0, weights=[len(chunk) or 1 for chunk in chunks]
        )

    def _encode(self, text: str) -> Any:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _frame(self, hypothesis: Any) -> tuple[list[int], list[int], list[int]]:
        """Return the prefix and suffix token ids for a premise, and the suffix's segment ids."""
        pair = self.tokenizer.post_process(hypothesis, hypothesis)
        start = pair.special_tokens_mask.index(0)
        end = start + len(hypothesis)
        return pair.ids[:start], pair.ids[end:], pair.type_ids[end:]

    def _run(self, pairs: Sequence[tuple]) -> np.ndarray:
        sequences = [prefix + chunk + suffix for (prefix, suffix, _), chunk in pairs]
        input_ids = np.full(
            (len(sequences), max(map(len, sequences))), self.pad_id, dtype=np.int64
        )
        attention_mask = np.zeros_like(input_ids)
        token_type_ids = np.zeros_like(input_ids)
        for i, (sequence, ((_, _, segment_ids), _)) in enumerate(zip(sequences, pairs)):
            input_ids[i, : len(sequence)] = sequence
            attention_mask[i, : len(sequence)] = 1
            token_type_ids[i, len(sequence) - len(segment_ids) : len(sequence)] = (
                segment_ids
            )
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask,
            "token_type_ids": token_type_ids,
        }
        inputs = {
            spec.name: available_inputs[spec.name] for spec in self.session.get_inputs()
        }
        return self.session.run(None, inputs)[0][:, self.entailment_index]
