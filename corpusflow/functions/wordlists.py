"""Constant word lists used by the cleaning recipes.

Both lists are parameters of every operator that uses them; these are the
defaults.
"""

# The standard English stop-word list of the NLTK corpus (179 words), in its
# published order.
ENGLISH_STOP_WORDS = tuple("""
i me my myself we our ours ourselves you you're you've you'll you'd your yours
yourself yourselves he him his himself she she's her hers herself it it's its
itself they them their theirs themselves what which who whom this that that'll
these those am is are was were be been being have has had having do does did
doing a an the and but if or because as until while of at by for with about
against between into through during before after above below to from up down
in out on off over under again further then once here there when where why how
all any both each few more most other some such no nor not only own same so
than too very s t can will just don don't should should've now d ll m o re ve
y ain aren aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn
hasn't haven haven't isn isn't ma mightn mightn't mustn mustn't needn needn't
shan shan't shouldn shouldn't wasn wasn't weren weren't won won't wouldn
wouldn't
""".split())

# Negations and auxiliaries that carry sentiment, kept out of the stop list
# when cleaning reviews (36 words).
SENTIMENT_KEEP_WORDS = (
    "against", "not", "don", "don't", "ain", "are", "aren't", "could", "couldn't",
    "did", "didn't", "does", "doesn't", "had", "hadn't", "has", "hasn't",
    "have", "haven't", "is", "isn't", "might", "mightn't", "must", "mustn't",
    "need", "needn't", "should", "shouldn't", "was", "wasn't", "were",
    "weren't", "won't", "would", "wouldn't",
)


def review_stop_words(stop=ENGLISH_STOP_WORDS, keep=SENTIMENT_KEEP_WORDS) -> tuple[str, ...]:
    """The stop list minus the keep-list, in stop-list order."""
    keep_set = set(keep)
    return tuple(w for w in stop if w not in keep_set)
