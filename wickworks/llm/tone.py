"""Dense tone features for text: insults, their proximity to second-person pronouns, all-caps words and obfuscation."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wickworks.llm.chunks import dictionary_encode_words, get_bytes_and_offsets
from wickworks.llm.lexicons import LEETSPEAK_MAP, SECOND_PERSON, matches_any_term

EDGE_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("@$"))) + "«»“”„‘’¡¿…"
OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[013457$]\pL{3}|\pL{3}[3$@]$"
# Maximum number of words between an insult and a pronoun for the insult to count as targeted.
PROXIMITY_WINDOW_WORDS = 4
BYTE_CLASSES = (string.ascii_uppercase, string.punctuation, "!", "?")


class TokenizedTexts:
    """A batch of tokenized texts. ``plain`` is the vocabulary, lowercased, deobfuscated and trimmed of punctuation."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.owner, self.code, vocabulary = dictionary_encode_words(texts)
        trimmed = pc.utf8_trim(vocabulary, EDGE_PUNCTUATION)
        self.shouted = pc.and_(
            pc.utf8_is_upper(trimmed), pc.greater(pc.binary_length(trimmed), 2)
        ).to_numpy(False)
        lower = pc.utf8_lower(trimmed)
        non_alpha = ~pc.utf8_is_alpha(lower).to_numpy(False)
        self.disguised = np.zeros(len(lower), bool)
        self.disguised[non_alpha] = pc.match_substring_regex(
            lower.filter(non_alpha), OBFUSCATION_PATTERN
        ).to_numpy(False)
        deobfuscated = pc.replace_substring_regex(
            lower.filter(self.disguised), "[*._]", ""
        )
        for leet_char, letter in LEETSPEAK_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, leet_char, letter)
        self.plain = pc.replace_with_mask(lower, pa.array(self.disguised), deobfuscated)

    def distinct(self) -> pa.Array:
        """Return the normalized forms of each text's distinct words."""
        text_idx, word_ids = np.divmod(
            np.unique(self.owner.astype(np.int64) << 32 | self.code), 2**32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(self.texts) + 1)),
            self.plain.take(word_ids),
        )

    def features(self, lexicons: Sequence[Sequence[str]]) -> np.ndarray:
        """Return a feature matrix with one row per text.

        The columns are the count and density of lexicon matches (overall and per lexicon), the count of matches
        near a second-person pronoun, the inverse distance of the nearest one, the count of obfuscated matches,
        the rates of second-person, all-caps and obfuscated words, and the rates of capitals and punctuation.
        """
        lexicon_masks = [matches_any_term(self.plain, terms) for terms in lexicons]
        is_insult = np.logical_or.reduce(lexicon_masks)
        is_pronoun = matches_any_term(
            self.plain, [f"{word} " for word in SECOND_PERSON]
        )
        n_words = np.bincount(self.owner, minlength=len(self.texts)).clip(min=1)
        counts = [self._count(mask) for mask in (is_insult, *lexicon_masks)]
        return np.column_stack(
            [
                *counts,
                *[count / n_words for count in counts],
                *self._aim(is_insult, is_pronoun),
                self._count(is_insult & self.disguised),
                *[
                    self._count(mask) / n_words
                    for mask in (is_pronoun, self.shouted, self.disguised)
                ],
                self._byte_rates(),
            ]
        )

    def _count(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner[mask[self.code]], minlength=len(self.texts))

    def _aim(
        self, is_insult: np.ndarray, is_pronoun: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        insult_pos = np.flatnonzero(is_insult[self.code])
        pronoun_pos = np.flatnonzero(is_pronoun[self.code])
        distance = np.full(len(insult_pos), np.inf)
        text_idx = self.owner[insult_pos]
        for offset in (-1, 0) if len(pronoun_pos) else ():
            neighbor = pronoun_pos.take(
                np.searchsorted(pronoun_pos, insult_pos) + offset, mode="clip"
            )
            distance = np.minimum(
                distance,
                np.where(
                    self.owner[neighbor] == text_idx, abs(neighbor - insult_pos), np.inf
                ),
            )
        proximity = np.zeros(len(self.texts))
        np.maximum.at(proximity, text_idx, 1 / distance.clip(min=1))
        return (
            np.bincount(
                text_idx[distance <= PROXIMITY_WINDOW_WORDS + 1],
                minlength=len(self.texts),
            ),
            proximity,
        )

    def _byte_rates(self) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(self.texts)
        classes = np.array(
            [[chr(byte) in chars for chars in BYTE_CLASSES] for byte in range(256)],
            float,
        )
        counts = np.array(
            [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
        )
        return counts @ classes / np.diff(offsets).clip(min=1)[:, None]
