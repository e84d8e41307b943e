"""Names shared by the jobs: tables, event names, business-day offset and feature lists.

The values here describe the tracked game's data model; they are stated once so that
every job, test and report agrees on them.
"""

from __future__ import annotations

# Hours subtracted from the device time to get the business time; a business day
# starts at 08:00 wall-clock time.
BUSINESS_DAY_OFFSET_HOURS = 8

# Event names written by the game client.
LOGIN = "login"
LOGOUT = "logout"
RANKED_START = "game_ranked_start"
UNRANKED_START = "game_unranked_start"
RANKED_END = "game_ranked_end"
UNRANKED_END = "game_unranked_end"
TALENT = "development_talent"
DAILY_QUEST = "daily_quest"
AD_END = "iaa_end"
DIAMOND_SPEND = "diamond_consume"
SAPPHIRE_SPEND = "sapphire_consume"
PAYMENT = "payment"

MATCH_STARTS = (RANKED_START, UNRANKED_START)
MATCH_ENDS = (RANKED_END, UNRANKED_END)
MATCH_MODES = ("ranked", "unranked")

# The ten event names the churn snapshot reads.
SNAPSHOT_EVENT_NAMES = (
    LOGIN, LOGOUT, RANKED_START, UNRANKED_START, RANKED_END, UNRANKED_END,
    TALENT, DAILY_QUEST, AD_END, DIAMOND_SPEND,
)

# Literal property values written by the client: a won match, a successful ad.
WIN_RESULT = "勝利"
AD_SUCCESS = "成功"
AD_REWARD_TYPE = "reward"

# Longest session counted, in minutes.
SESSION_CAP_MINUTES = 180.0

# Channel value flagged as the Apple store.
APPLE_CHANNEL = "apple"

# Diamond spend categories that get their own first-week column, in report order.
SPEND_CATEGORIES = (
    "battle_pass", "battle_pass_exp", "buy_player", "clothes", "clothes_status", "coin",
    "contract_player_shop", "daily_pass", "evolve_shop", "fancy", "limit_shop",
    "monthly_card", "player_coin", "player_star", "skill_slot", "turntable", "sticker",
)

REVENUE_HORIZONS = (60, 90, 120, 180)
REVENUE_LABELS = tuple(f"revenue_{n}" for n in REVENUE_HORIZONS)
LABEL = "revenue_180"

# Text columns of the cohort table that the revenue model encodes as numbers.
CATEGORY_COLUMNS = ("channel", "first_player", "country")

# The 71 stored first-week feature columns of the cohort table, in stored order.
FEATURE_COLUMNS = (
    "pay_count_7days", "pay_amount_7days", "pay_amount_avg", "first_pay_amount",
    "first_pay_day", "iaa_count_7days", "iaa_income_7days", "iaa_first_day", "iaa_click_avg",
    "iaa_click_slope", "iaa_click_slope_count",
    "login_day2", "login_day3", "login_day4", "login_day5", "login_day6", "login_day7",
    "online_time_day1", "online_time_day2", "online_time_day3", "online_time_day4",
    "online_time_day5", "online_time_day6", "online_time_day7",
    "online_time_slope", "online_time_slope_count", "first_online_slope",
    "first_online_slope_count", "battle", "battle_slope", "battle_slope_count",
    "battle_win_ratio", "battle_power_diff", "battle_ping", "battle_rank_class", "battle_real",
    "battle_real_count", "battle_real_win_ratio", "battle_real_power_diff", "quest",
    "quest_slope", "quest_slope_count", "max_level_slope", "max_level_slope_count",
    "level_training", "talent_sum", "talent_max_count", "day", "diamond_consume",
    "diamond_consume_avg", "diamond_consume_slope_count", "sapphire_consume_avg",
    "sapphire_consume_slope_count",
    "diamond_battle_pass", "diamond_battle_pass_exp", "diamond_buy_player", "diamond_clothes",
    "diamond_clothes_status", "diamond_coin", "diamond_contract_player_shop",
    "diamond_daily_pass", "diamond_evolve_shop", "diamond_fancy", "diamond_limit_shop",
    "diamond_monthly_card", "diamond_player_coin", "diamond_player_star", "diamond_skill_slot",
    "diamond_turntable", "diamond_sticker", "diamond_sticker_avg",
)

# Model inputs: stored features, then the encoded categories.
ENCODED_COLUMNS = tuple(f"{c}_enc" for c in CATEGORY_COLUMNS)
MODEL_FEATURES = FEATURE_COLUMNS + CATEGORY_COLUMNS

# Tracking envelope written for each batch of forecasts.
PREDICTION_EVENT_NAME = "ai_pred_180revenue"
PREDICTION_EVENT_TYPE = "track_update"
ENVELOPE_SIZE = 1000
