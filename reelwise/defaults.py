"""Default recommender parameters. Operators accept overrides as keyword arguments."""

SEED = 42

# Train/test split and number of cross-validation folds.
TRAIN_PERCENT = 80
FOLDS = 3

# Hyperparameter grid for tuning the factor model.
GRID_MAX_ITERS = (20, 50, 100)
GRID_REG_PARAMS = (0.1, 0.01, 0.5)
GRID_RANKS = (10, 50, 100)

# Recommendations per user during evaluation. A rating or score strictly above the threshold counts as liked.
NUM_RECOMMENDATIONS = 100
LIKE_THRESHOLD = 2.0

# Number of neighbours per neighbourhood prediction, and the factor model's weight in the hybrid blend.
NUM_NEIGHBORS = 10
ALS_WEIGHT = 0.7

# Length of published recommendation lists, and the minimum co-rating count for a well-supported similarity.
PAGE_SIZE = 10
MIN_SUPPORT = 5
