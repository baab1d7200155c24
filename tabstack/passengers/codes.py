"""Category encodings, bin edges and imputation defaults for the passenger features."""

# Model input columns, in feature vector order.
FEATURES = (
    "pclass",
    "sex_code",
    "age_band",
    "fare_band",
    "port_code",
    "is_alone",
    "title_code",
)

SEX_CODES = {"female": 0, "male": 1}
PORT_CODES = {"S": 0, "Q": 1, "C": 2}

# Maps rare and foreign titles to a canonical title. 'BigPotato' is the category for noble,
# military and professional titles.
MERGED_TITLES = {
    "Capt": "BigPotato",
    "Col": "BigPotato",
    "Countess": "BigPotato",
    "Dr": "BigPotato",
    "Jonkheer": "BigPotato",
    "Major": "BigPotato",
    "Lady": "BigPotato",
    "Rev": "BigPotato",
    "Sir": "BigPotato",
    "Mlle": "Miss",
    "Ms": "Miss",
    "Dona": "Miss",
    "Mme": "Mrs",
    "Don": "Mr",
}
TITLE_CODES = {"BigPotato": 1, "Master": 2, "Miss": 3, "Mrs": 4, "Mr": 5}
OTHER_TITLE_CODE = 0

# Inner edges of the right-closed fare and age bins.
FARE_EDGES = (7.925, 14.5, 31.275)
AGE_EDGES = (16, 32, 48, 64)

# Fill value for a missing port of embarkation.
DEFAULT_PORT = "C"

# Sentinel value for an unknown fare, and a typical fare for each class.
UNKNOWN_FARE = 0.0
CLASS_FARES = {1: 61.0, 2: 15.0, 3: 8.0}

SEED = 0
N_FOLDS = 5
