"""Default feature sets, hyperparameter grids and quality gate thresholds for the jobs."""

# Feature sets by ID. The order within a set defines the model's input order.
PRICE_AND_TRAFFIC = ("cpa", "visits")
LINEAR_FEATURE_SETS = {
    1: PRICE_AND_TRAFFIC,
    2: ("cpa", "age"),
    3: ("cpa", "visits", "city", "state", "age"),
    4: ("cpa", "visits", "age", "state"),
}
FOREST_FEATURE_SETS = {
    1: PRICE_AND_TRAFFIC,
    2: ("cpa",),
    3: ("cpa", "age", "num_sources"),
    4: ("cpa", "age"),
    5: ("cpa", "state"),
    6: ("cpa", "onetcode"),
}
SPEND_FEATURE_SETS = {
    1: ("spend", "city", "visitsorganic"),
    2: ("spend", "visitsorganic"),
    3: ("spend", "visitsorganic", "state", "city"),
    4: ("spend", "visitsorganic", "state"),
}
DEFAULT_SPEND_FEATURES = SPEND_FEATURE_SETS[3]
LEARNER_LABEL = "applications_paid"
LEARNER_FEATURES = ("visits_organic", "age", "spend")

# Hyperparameter grids and the number of cross-validation folds for each search.
LINEAR_PENALTIES = (0.0, 0.025, 0.05, 0.075, 0.1, 0.2, 0.3)
SPEND_PENALTIES = (0.3, 0.5, 0.7, 0.8, 0.9)
GLM_ITERATION_LIMITS = (1, 5, 10)
FOREST_BIN_COUNTS = (314, 316, 318)
FOREST_SIZES = (18, 19, 20)
LINEAR_FOLDS = 4
SPEND_FOLDS = 3
FOREST_FOLDS = 3

# Release thresholds: R-squared passes strictly above its minimum, RMSE strictly below its maximum.
LINEAR_MIN_R2 = 0.75
FOREST_MIN_R2 = 0.7
MAX_RMSE = 4.0
