"""Cheap, noisy labelling functions for toxic text. Each function either fires or abstains."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays
from tillhouse.llm.terms import TermSet, tokenise_normalised

# Common abusive or polite words, with one labelling function per lexicon.
LEXICONS = {
    "insults": """clown cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron
        morons stupid""",
    "contempt": "despicable disgusting filthy pathetic repulsive useless vile worthless",
    "dehumanising": "degenerate filth garbage parasite parasites scum subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap fuck fucker fucking shit",
    "german": "abschaum arschloch dummkopf mistkerl scheiße trottel versager vollidiot",
    "french": "abruti connard connasse crétin imbécile merde ordure salaud",
    "spanish": "basura cabrón estúpido gilipollas idiota imbécil mierda pendejo",
    "courtesy": "appreciate bitte danke gracias kindly merci please regards thank thanks welcome",
}
# Regexes for phrases and typography, with one labelling function per pattern.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total))\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) you|kill yourself|deserves? to die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|[i1]d[i1]0t|m0r[o0]n)",
    "shouting": r"(?:[A-Z]{3,}[ !]+){2}[A-Z]{3,}!",
}
# Labelling functions based on the presence, count or density of learned terms.
LEARNED_FUNCTION_NAMES = (
    "learned_word",
    "learned_stem",
    "several_learned",
    "dense_learned",
    "lone_sign",
)
DENSE_TERM_RATIO = 0.01
ISOLATED_TERM_RATIO = 0.004

LABELLING_FUNCTION_NAMES = (*LEXICONS, *PATTERNS, *LEARNED_FUNCTION_NAMES)
# Weight of each function before accuracies are estimated. Negative weights vote "clean".
PRIOR_WEIGHTS = np.array(
    [
        {"courtesy": -0.1, "lone_sign": -1.0, "shouting": 0.0}.get(name, 0.5)
        for name in LABELLING_FUNCTION_NAMES
    ]
)


class LabellingFunctions:
    """Built-in labelling functions, plus those on terms learned from labelled text in any language."""

    def __init__(self, learned_terms: TermSet):
        lexicons = {
            name: TermSet.of_words(text.split()).hashes
            for name, text in LEXICONS.items()
        }
        is_stem = learned_terms.hashes % 2 == 1
        groups = [
            *lexicons.values(),
            learned_terms.hashes[~is_stem],
            learned_terms.hashes[is_stem],
        ]
        self._terms = TermSet(np.concatenate(groups))
        self._groups = np.array(
            [np.isin(self._terms.hashes, group) for group in groups]
        )
        self._abusive = ~np.isin(self._terms.hashes, lexicons["courtesy"])
        self.abusive_terms = self._terms.hashes[self._abusive]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of which `LABELLING_FUNCTION_NAMES` fire, one row per text."""
        words = tokenise_normalised(texts)
        hit_words, hit_terms = self._terms.hits(words)

        def count_matches(term_mask: np.ndarray) -> np.ndarray:
            return np.diff(
                np.searchsorted(
                    np.unique(hit_words[term_mask[hit_terms]]), words.bounds
                )
            )

        *lexicon_hits, whole_word_hits, stem_hits = map(count_matches, self._groups)
        learned_hits = count_matches(self._groups[-2:].any(axis=0))
        abusive_hits = count_matches(self._abusive)
        filled_texts = texts.fill_null("")
        return np.column_stack(
            [
                *(hits > 0 for hits in lexicon_hits),
                *(
                    pc.match_substring_regex(filled_texts, pattern)
                    for pattern in PATTERNS.values()
                ),
                whole_word_hits > 0,
                stem_hits > 0,
                learned_hits > 1,
                learned_hits > DENSE_TERM_RATIO * words.counts,
                (abusive_hits > 0)
                & (abusive_hits < ISOLATED_TERM_RATIO * words.counts),
            ]
        )

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return `votes` as an Arrow list array."""
        return arrays.to_list_array(
            self.votes(texts).ravel(),
            len(LABELLING_FUNCTION_NAMES) * np.arange(len(texts) + 1),
        )
