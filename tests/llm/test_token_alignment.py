import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyflow.llm import token_alignment
from tallyflow.llm.bpe import byte_characters
from tests.llm.rows import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def brute_force(texts, tokenizer_json, model):
    """The alignment by walking along both token lists of each text."""
    first, second = Tokenizer.from_str(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    value = {c: b for b, c in enumerate(byte_characters())}

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    aligned, documents_with = [], Counter()
    for text in texts:
        groups, links = [], Counter()
        spelt = [[], []]
        if text:
            spelt = [[(i, bytes(value[c] for c in first.id_to_token(i))) for i in
                      first.encode(" " + text, add_special_tokens=False).ids], [(i, piece(i)) for i in second.encode(text)]]
        if text and all(b"".join(b for _, b in side) == (" " + text).encode() for side in spelt):
            at, end, group = [0, 0], [0, 0], ([], [])
            while at[0] < len(spelt[0]) or at[1] < len(spelt[1]):
                side = 0 if end[0] <= end[1] and at[0] < len(spelt[0]) else 1
                number, part = spelt[side][at[side]]
                at[side], end[side] = at[side] + 1, end[side] + len(part)
                group[side].append(number)
                if end[0] == end[1]:
                    groups.append(group)
                    group = ([], [])
            for a, b in groups:
                links.update((x, y) for x in a for y in b)
        aligned.append((groups, links))
        documents_with.update(links.keys())
    most = defaultdict(int)
    for (a, _), n in documents_with.items():
        most[a] = max(most[a], n)
    for groups, links in aligned:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
               sum(n for p, n in links.items() if documents_with[p] == most[p[0]]),
               sum(n * documents_with[p] for p, n in links.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [0, 20, 100_000])
def test_same_as_walking_along_the_tokens(spark, files, frequent):
    texts = [*ODD_TEXTS, *map(sentence, range(20)), "a  b", "▁mark", "<|endoftext|> <s> <0x41>", "ﬁ é", " edge ",
             "Größe über\r\n\tstraße", "naïve café", sentence(3)]
    found = token_alignment.align(documents(spark, texts, pairs=1, row=2), *files, frequent=frequent).collect()
    assert [tuple(r)[1:] for r in sorted(found, key=lambda r: r.doc_id)] == list(brute_force(texts, *files))


def test_no_documents(spark, files):
    assert token_alignment.align(documents(spark, []), *files).count() == 0
