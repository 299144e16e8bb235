"""Key, feature and label column names shared across the package."""

CARD_KEY = ("race_date", "track_code")
RACE = (*CARD_KEY, "race_number")
STARTER_KEY = (*RACE, "horse_name")

# Model input features, in design-matrix order. All are known before the race starts.
NUMERIC_FEATURES = (
    "purse",
    "distance_furlongs",
    "class_rating",
    "field_size",
    "post_pos",
    "weight",
    "age",
    "claim_price",
    "morning_line_decimal_odds",
    "morning_line_implied_prob",
    "horse_prior_starts",
    "horse_win_pct",
    "horse_itm_pct",
    "horse_avg_speed_last3",
    "horse_avg_speed_last5",
    "horse_best_speed_lifetime",
    "horse_avg_finish_last5",
    "horse_days_since_last_race",
    "horse_is_debut",
    "horse_surface_win_pct",
    "horse_surface_starts",
    "horse_distbucket_win_pct",
    "horse_distbucket_starts",
    "horse_track_win_pct",
    "horse_track_starts",
    "jockey_prior_mounts",
    "jockey_win_pct",
    "jockey_itm_pct",
    "jockey_win_pct_last50",
    "trainer_prior_starts",
    "trainer_win_pct",
    "trainer_win_pct_last50",
    "trainer_horse_prior_starts",
    "trainer_horse_prior_wins",
)
CATEGORICAL_FEATURES = (
    "track_condition",
    "surface",
    "race_class",
    "sprint_route",
    "sex",
    "meds",
    "equip",
)
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Known only after the race. Do not rely on the prefix: post_pos and post_time are pre-race columns.
POST_RACE_COLUMNS = (
    "post_official_fin",
    "post_speed_rating",
    "post_finish_time",
    "post_final_call_pos",
    "post_final_call_lengths",
    "post_dollar_odds",
    "post_win_payoff",
)
LABEL_COLUMNS = ("won", "in_the_money")
