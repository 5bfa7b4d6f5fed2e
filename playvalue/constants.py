"""Model constants, the play-type dimension and the league-table contract labels."""

from __future__ import annotations

SK = ["season", "season_type"]
PK = ["season", "season_type", "player_id"]
PULL = ["season", "season_type", "fetched_at"]

# The eleven play types as the feed names them, with the slug used in column names, the
# presence-flag label shown on the site, and the role category they belong to.
PLAY_TYPES = [
    ("Isolation", "iso", "ISO", "on_ball"),
    ("PRBallHandler", "prballhandler", "PNRBH", "on_ball"),
    ("Postup", "postup", "Post-Up", "on_ball"),
    ("Misc", "misc", "Misc", "on_ball"),
    ("PRRollman", "prrollman", "Roll and Pop", "partner"),
    ("Handoff", "handoff", "Handoff", "partner"),
    ("Spotup", "spotup", "Spot-Up", "space"),
    ("OffScreen", "offscreen", "Off Screen", "space"),
    ("Cut", "cut", "Open Rim", "crash"),
    ("OffRebound", "offrebound", "Putbacks", "crash"),
    ("Transition", "transition", "Transition", "transition"),
]
FEED_NAMES = [p[0] for p in PLAY_TYPES]
SLUGS = [p[1] for p in PLAY_TYPES]
SLUG_OF = {p[0]: p[1] for p in PLAY_TYPES}
FLAG_LABEL = {p[1]: p[2] for p in PLAY_TYPES}
CATEGORY_OF = {p[1]: p[3] for p in PLAY_TYPES}
HALF_COURT_SLUGS = [s for s in SLUGS if s != "transition"]
CATEGORIES = ["on_ball", "partner", "space", "crash"]
CATEGORY_SLUGS = {c: [s for s in SLUGS if CATEGORY_OF[s] == c] for c in CATEGORIES}
# On-ball scoring plays used by the half-court playmaking model (Misc is on-ball but not here).
OBS_SLUGS = ["iso", "prballhandler", "postup"]
# Half-court scoring plays for the half-court share (roll-and-pop is left out).
HCS_SLUGS = [s for s in HALF_COURT_SLUGS if s != "prrollman"]

# Statistics kept per play type when the long rows are pivoted wide.
PLAY_STATS = [("gp", "bigint"), ("poss", "bigint"), ("ppp", "double"), ("pts", "bigint"),
              ("fga", "bigint"), ("fgm", "bigint"), ("tov_poss_pct", "double"),
              ("score_poss_pct", "double"), ("percentile", "double")]

# Passing and playmaking parameters.
FT_AST_NO_SHOT_SHARE = 0.2     # share of free-throw assists that come without a shot
POINTS_PER_FT_AST = 1.7        # league points per free-throw assist
PADDING_PLAYS = 400            # pseudo-plays used to shrink playmaking efficiency
HC_SHARE_MIN = 0.7234          # clamp of the half-court share of scoring plays
HC_SHARE_MAX = 0.86859
# Fixed linear model for half-court playmaking plays: intercept, total playmaking plays,
# on-ball scoring plays, half-court share.
HC_MODEL = (-165.3686815, 0.815899448, 0.025486432, 208.2506342)
# Fixed linear model for transition playmaking plays: intercept, transition scoring plays,
# total playmaking plays, half-court share.
TR_MODEL = (171.1093094, 0.015129861, 0.166406246, -215.8731256)
# Floor-raising quadratic in on-ball plays per unit: intercept, linear, quadratic term, and
# the possessions a player needs to count in the season's centring mean.
FLOOR_MODEL = (0.189572, 0.227392, -0.003175)
FLOOR_MIN_POSS = 600
ON_BALL_SHARE_SCALE = 67.5     # on-ball plays per 36 minutes that count as a 100% share
TINY = 1e-9                    # floor for minute and possession divisors

# Assist point share: shot classes are catch-and-shoot (cs), pull-up after one dribble
# (pu1), pull-up after two or more (pu2), inside 10 ft after 0-1 dribbles (lt01) and
# inside 10 ft after 2+ (lt2). Quick classes come after at most one dribble.
SHOT_CLASSES = ["cs", "pu1", "pu2", "lt01", "lt2"]
QUICK_CLASSES = ["cs", "pu1", "lt01"]
# Share of each play type's made shots in the five classes (transition is derived).
SHOT_MIX = {
    "iso": (0.00, 0.02, 0.40, 0.03, 0.55),
    "prballhandler": (0.00, 0.10, 0.30, 0.05, 0.55),
    "postup": (0.02, 0.03, 0.05, 0.30, 0.60),
    "misc": (0.20, 0.20, 0.20, 0.20, 0.20),
    "prrollman": (0.25, 0.02, 0.00, 0.65, 0.08),
    "handoff": (0.05, 0.20, 0.25, 0.10, 0.40),
    "spotup": (0.80, 0.10, 0.00, 0.02, 0.08),
    "offscreen": (0.70, 0.15, 0.02, 0.08, 0.05),
    "cut": (0.00, 0.00, 0.00, 1.00, 0.00),
    "offrebound": (0.00, 0.00, 0.00, 0.97, 0.03),
}
# Transition's non-catch-and-shoot makes split over pu1, pu2, lt01, lt2 in these shares.
TRANSITION_NON_CS_MIX = (0.05, 0.15, 0.40, 0.40)
# Share of each class's makes that were assisted, per play type.
ASSIST_RATE = {
    "iso": (0.0, 0.0, 0.0, 0.0, 0.0),
    "prballhandler": (0.0, 0.0, 0.0, 0.0, 0.0),
    "postup": (1.00, 0.70, 0.20, 0.70, 0.25),
    "misc": (0.80, 0.50, 0.20, 0.70, 0.30),
    "prrollman": (1.0, 1.0, 1.0, 1.0, 1.0),
    "handoff": (1.0, 1.0, 1.0, 1.0, 1.0),
    "spotup": (1.0, 1.0, 1.0, 1.0, 1.0),
    "offscreen": (1.0, 1.0, 1.0, 1.0, 1.0),
    "cut": (1.0, 1.0, 1.0, 1.0, 1.0),
    "offrebound": (0.0, 0.0, 0.0, 0.0, 0.0),
    "transition": (1.00, 0.95, 0.20, 1.00, 0.15),
}
RESIDUAL_QUICK_SHARE = 0.55    # share of unexplained assisted makes taken as quick
RESIDUAL_POINTS_PER_MAKE = 2.2
LT_POINTS_PER_MAKE = 2.0
TRANSITION_CS_BOUNDS = (0.05, 0.40)
RESIDUAL_SHARE_MAX = 0.20
ASSIST_SHARE_BOUNDS = (0.65, 0.90)

# Feed policy: required columns and the minimum distinct rows of one pull.
FEED_POLICY = {
    "box": (["player_id"], 150),
    "passing": (["player_id"], 150),
    "play_types": (["player_id", "play_type"], 500),
    "pbp": (["EntityId", "Name"], 150),
}

# Staging validation limits.
STAGE_MIN_ROWS = 200
STAGE_MAX_ROWS = 900
SOURCE_MISSING_MAX = 0.9
BLANK_NAME_MAX = 0.05

# ----- league-table contract ------------------------------------------------------------
UNITS = ["g", "36", "75"]
GROUP_LABEL = {
    "on_ball": "On-ball",
    "partner": "Off-ball: Partner",
    "space": "Off-ball: Space",
    "crash": "Off-ball: Crash",
    "transition": "Transition",
    "total": "Total",
    "scoring": "Scoring",
    "playmaking": "Playmaking",
    "half_court": "Half court",
    "off_ball": "Off-ball",
}
ROLE_GROUPS = ["on_ball", "partner", "space", "crash", "transition", "off_ball",
               "half_court", "total", "scoring", "playmaking"]


def block_labels(group: str) -> list[str]:
    """The ten columns of one group: PRF, plays and PC per unit plus the rating."""
    name = GROUP_LABEL[group]
    pc_suffix = " (ex. floor raising)" if group == "total" else ""
    return ([f"{name} PRF/{u}" for u in UNITS] + [f"{name} Plays/{u}" for u in UNITS]
            + [f"{name} rORTG"] + [f"{name} PC/{u}{pc_suffix}" for u in UNITS])


def pc_label(group: str, unit: str, adjusted: bool = False) -> str:
    name = GROUP_LABEL[group]
    if adjusted:
        return f"{name} PC/{unit} (floor raising adj.)"
    if group == "total":
        return f"{name} PC/{unit} (ex. floor raising)"
    return f"{name} PC/{unit}"


FLAG_COLUMNS = [
    ("Has data? All", "has_all"), ("Has data? Any category", "has_any"),
    ("Has data? ISO", "has_iso"), ("Has data? PNRBH", "has_pnrbh"),
    ("Has data? Post-Up", "has_post_up"), ("Has data? Misc", "has_misc"),
    ("Has data? On-ball", "has_on_ball"), ("Has data? Passing", "has_passing"),
    ("Has data? Roll and Pop", "has_roll_and_pop"), ("Has data? Handoff", "has_handoff"),
    ("Has data? Off-ball: Partner", "has_partner"), ("Has data? Spot-Up", "has_spot_up"),
    ("Has data? Off Screen", "has_off_screen"), ("Has data? Off-ball: Space", "has_space"),
    ("Has data? Open Rim", "has_open_rim"), ("Has data? Putbacks", "has_putbacks"),
    ("Has data? Off-ball: Crash", "has_crash"), ("Has data? Transition", "has_transition"),
]
FLAG_OF_SLUG = {"iso": "has_iso", "prballhandler": "has_pnrbh", "postup": "has_post_up",
                "misc": "has_misc", "prrollman": "has_roll_and_pop", "handoff": "has_handoff",
                "spotup": "has_spot_up", "offscreen": "has_off_screen", "cut": "has_open_rim",
                "offrebound": "has_putbacks", "transition": "has_transition"}
KEY_LABELS = ["Player", "Year", "Season type", "Tm"]


def contract_labels() -> list[str]:
    """The 151 league-table columns in contract order."""
    cols = KEY_LABELS + ["Games", "Minutes", "Possessions", "Years experience"]
    for g in ["on_ball", "partner", "space", "crash", "transition", "total", "scoring",
              "playmaking"]:
        cols += block_labels(g)
    cols.append("% Playmaking")
    cols += [f"Floor raising PC/{u}" for u in UNITS]
    cols += [pc_label("on_ball", u, True) for u in UNITS]
    cols += [pc_label("total", u, True) for u in UNITS]
    cols += block_labels("half_court") + [pc_label("half_court", u, True) for u in UNITS]
    cols += block_labels("off_ball")
    cols += ["Total creation usage", "On-ball creation usage", "Off-ball creation usage",
             "Transition creation usage", "On-ball share", "On-ball playmaking ratio"]
    cols += [f"On-ball Scoring PC/{u}" for u in UNITS]
    cols += [f"On-ball Playmaking PC/{u}" for u in UNITS]
    cols += [label for label, _ in FLAG_COLUMNS]
    return cols


CONTRACT_LABELS = contract_labels()
STRING_LABELS = set(KEY_LABELS)
BOOLEAN_LABELS = {label for label, _ in FLAG_COLUMNS}
