"""A small English seed lexicon. Fitting on labelled documents updates its weights and adds terms in their languages."""

# Insults and abusive phrases, each with a weight of up to 1. A trailing * matches any suffix.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "cretin": 0.8,
    "dickhead*": 1.0,
    "drop dead": 0.8,
    "dumb": 0.5,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "go to hell": 0.8,
    "idiot*": 0.8,
    "imbecile*": 0.8,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "loser": 0.5,
    "moron": 0.8,
    "morons": 0.8,
    "motherfuck*": 1.0,
    "piece of shit": 1.0,
    "scumbag*": 1.0,
    "shut up": 0.5,
    "slut": 1.0,
    "stupid": 0.5,
    "whore": 1.0,
}

# Benign phrases that contain a seed term.
SEED_EXCEPTIONS = (
    "bastard sword",
    "clean and jerk",
    "drop dead gorgeous",
    "dumb luck",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "lucky loser",
    "shut up shop",
)
