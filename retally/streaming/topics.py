"""Names of the topics that the streaming jobs read and write."""

# Input topics, written by producers and consumed by the jobs.
TEXT_LINES = "word-count-input"
COLOUR_LINES = "favourite-colour-input"
TRANSACTIONS = "bank-account-transactions-v4"
RATING_ACTIONS = "book-rating-user-actions"

# Output topics of the five main jobs.
WORD_COUNTS = "word-count-output"
COLOUR_UPDATES = "favourite-colour-updates"
COLOUR_COUNTS = "favourite-colour-counts"
ACCOUNT_STATUS = "account-status-json"
BOOK_ACTION_COUNTS = "book-action-counts"
RATING_CHANGELOG = "user-ratings"
WINDOWED_COUNTS = "rating-counts-windowed"
DISTRIBUTION = "all-ratings-distribution"
USER_COUNTS = "user-rating-counts"
USER_SUMS = "user-rating-sums"
USER_AVERAGES = "user-rating-averages"
BOOK_COUNTS = "book-rating-counts"
BOOK_AVERAGES = "book-rating-averages"

# Dead-letter topics for records that the main jobs cannot process.
WORD_REJECTS = "word-count-rejects"
COLOUR_REJECTS = "favourite-colour-rejects"
ACCOUNT_REJECTS = "account-rejects"
BOOK_ACTION_REJECTS = "book-action-rejects"
RATING_REJECTS = "rating-rejects"

# Topics of the additional jobs.
FREQUENT_WORDS = "frequent-words"
ACCOUNT_FEED = "account-status-feed"
CURRENT_RATINGS = "current-ratings"
USER_STATISTICS = "user-rating-statistics"
USER_PROFILES = "user-profiles"
RATING_AGGREGATES = "rating-aggregates"
LEADERBOARD = "book-leaderboard"
DEDUPLICATED_ACTIONS = "book-distinct-actions"
SESSIONS = "rating-sessions"
