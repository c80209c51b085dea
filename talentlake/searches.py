"""Data source labels and the searches that every collection is expected to run."""

# Labels stored in the `source` column for adverts, repositories and survey responses.
ADVERT_SOURCE = "adzuna"
REPOSITORY_SOURCE = "github"
SURVEY_SOURCE = "stackoverflow"

# The job board is searched for every phrase in every country.
COUNTRIES = ("fr", "gb", "de", "nl", "be", "us")
PHRASES = (
    "data engineer",
    "data analyst",
    "data scientist",
    "software engineer",
    "backend developer",
    "python developer",
    "machine learning engineer",
)

# Repositories are searched once for each tracked language.
LANGUAGES = (
    "python",
    "java",
    "javascript",
    "typescript",
    "go",
    "scala",
    "rust",
    "kotlin",
    "csharp",
    "php",
    "swift",
    "dart",
)
