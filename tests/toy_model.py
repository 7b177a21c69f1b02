"""A synthetic entailment model for tests, written as a valid ONNX export directory.

Its weights are set directly from the labels' cue words, so its logits can be calculated by hand.
They are not representative of a pretrained model's predictions.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

from moodwire.operators.scorers import Label
from moodwire.workspace import new_folder

SPECIAL_TOKENS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]"]
CUE_LOGIT = 0.5

# Enum values from ONNX's TensorProto.DataType and AttributeProto.AttributeType.
FLOAT, INT64 = 1, 7
INT_ATTRIBUTE, INTS_ATTRIBUTE = 2, 7


def write_model(
    spark: SparkSession, labels: Sequence[Label], max_tokens: int = 512
) -> str:
    """Export a model whose entailment logit increases with the label's cue word count in the text."""
    label_words = [set(re.findall("[a-z]+", label.text.lower())) for label in labels]
    distinctive_words = [
        words - set.intersection(*label_words) for words in label_words
    ]
    vocab_words = sorted(
        set().union(*distinctive_words, *(label.cue_words for label in labels))
    )
    vocabulary = {
        token: index for index, token in enumerate([*SPECIAL_TOKENS, *vocab_words])
    }
    cue_weights, hypothesis_weights = np.zeros(
        (2, len(vocabulary), len(labels)), dtype="<f4"
    )
    for label_index, label in enumerate(labels):
        cue_weights[[vocabulary[word] for word in label.cue_words], label_index] = (
            CUE_LOGIT
        )
        for word in distinctive_words[label_index]:
            hypothesis_weights[vocabulary[word], label_index] = 1 / len(
                distinctive_words[label_index]
            )
    config = {
        "id2label": {"0": "contradiction", "1": "neutral", "2": "entailment"},
        "max_position_embeddings": max_tokens,
        "pad_token_id": 0,
    }
    artifacts = {
        "model.onnx": _encode_model(cue_weights, hypothesis_weights),
        "tokenizer.json": _tokenizer(vocabulary).encode(),
        "config.json": json.dumps(config).encode(),
    }
    model_dir = new_folder(spark, "entailment-model")
    for name, content in artifacts.items():
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{model_dir}/{name}")
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        stream.write(content)
        stream.close()
    return model_dir


def _tokenizer(vocabulary: dict[str, int]) -> str:
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    return tokenizer.to_str()


def _encode_model(cue_weights: np.ndarray, hypothesis_weights: np.ndarray) -> bytes:
    """Serialise the graph manually because the `onnx` package is not installed."""
    output_weights = np.zeros((cue_weights.shape[1], 3), dtype="<f4")
    output_weights[:, 2] = 1
    axes_attr = _encode_message((1, "axes"), (8, 1), (20, INTS_ATTRIBUTE))
    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, INT_ATTRIBUTE))
    nodes = [
        _encode_node("Gather", ["evidence", "input_ids"], "token_evidence"),
        _encode_node("Gather", ["asked", "input_ids"], "token_asked"),
        _encode_node(
            "ReduceSum", ["token_evidence"], "all_evidence", axes_attr, keepdims_attr
        ),
        _encode_node(
            "ReduceSum", ["token_asked"], "all_asked", axes_attr, keepdims_attr
        ),
        _encode_node("Mul", ["all_evidence", "all_asked"], "support"),
        _encode_node("MatMul", ["support", "to_entailment"], "logits"),
    ]
    weights = {
        "evidence": cue_weights,
        "asked": hypothesis_weights,
        "to_entailment": output_weights,
    }
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "cue_word_entailment"),
        *((5, _encode_tensor(name, values)) for name, values in weights.items()),
        (11, _encode_value_info("input_ids", INT64)),
        (11, _encode_value_info("attention_mask", INT64)),
        (12, _encode_value_info("logits", FLOAT)),
    )
    return _encode_message((1, 6), (7, graph), (8, _encode_message((1, ""), (2, 11))))


def _encode_node(
    op_type: str, inputs: Sequence[str], output: str, *attributes: bytes
) -> bytes:
    input_fields = ((1, name) for name in inputs)
    attr_fields = ((5, value) for value in attributes)
    return _encode_message(*input_fields, (2, output), (4, op_type), *attr_fields)


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    shape = ((1, size) for size in values.shape)
    return _encode_message(*shape, (2, FLOAT), (8, name), (9, values.tobytes()))


def _encode_value_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
