"""Default term lists for the URL filter: adult content, gambling, drug sales, piracy, spam and tracking."""

# A whole-word match on any of these terms blocks the URL.
STRICT_TERMS = (
    "porn",
    "porno",
    "pornography",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "sexcams",
    "milf",
    "nsfw",
    "casino",
    "casinos",
    "sportsbook",
    "free spins",
    "viagra",
    "cialis",
    "levitra",
    "no prescription",
    "warez",
    "keygen",
    "payday loan",
    "payday loans",
    "link farm",
    "buy followers",
)

# These terms also have benign uses. A URL's score sums the weights of its distinct terms; the default threshold is 2.
SOFT_TERMS = {
    1.5: ("spam",),
    1.0: (
        "adult",
        "sex",
        "sexy",
        "erotic",
        "nude",
        "nudes",
        "naked",
        "escort",
        "escorts",
        "fetish",
        "hookup",
        "bet",
        "bets",
        "betting",
        "gamble",
        "gambling",
        "poker",
        "roulette",
        "slots",
        "jackpot",
        "lottery",
        "pill",
        "pills",
        "steroids",
        "meds",
        "crack",
        "cracked",
        "nulled",
        "torrent",
        "replica",
        "ads",
        "adserver",
        "popup",
        "popunder",
        "track",
        "tracker",
        "affiliate",
        "backlinks",
        "free",
        "cheap",
        "bonus",
        "win",
        "prize",
    ),
    0.5: (
        "hot",
        "girls",
        "teen",
        "cam",
        "cams",
        "dating",
        "live",
        "odds",
        "cash",
        "money",
        "loan",
        "loans",
        "pharmacy",
        "buy",
        "discount",
        "promo",
        "click",
        "download",
        "serial",
        "farm",
        "online",
    ),
}
