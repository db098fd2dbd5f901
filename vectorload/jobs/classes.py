"""Target class definitions used by the jobs."""

from vectorload.classes import ClassDefinition, Property, define_class

ARTICLE = define_class("Article", title="text", content="text", word_count="int")
FULL_ARTICLE = define_class(
    "FullArticle",
    title="text",
    content="text",
    word_count="int",
    keywords="text[]",
    is_public="boolean",
    price="number",
    published_on="date",
)
EXPORTED_ARTICLE = define_class(
    "ExportedArticle",
    row_id="text",
    title="text",
    content="text",
    word_count="int",
    price="number",
    is_public="boolean",
    published_on="date",
)
# Accepts any article with a valid id.
HEADLINE = define_class("Headline", title="text")
PASSAGE = define_class("Passage", title="text")
PLACE = define_class("Place", title="text", geo="geoCoordinates")
VENUE_DETAILS = define_class(
    "VenueDetails",
    details={
        "seats": "int",
        "floor_area": "number",
        "note": "text",
        "inspections": [
            {
                "passed": "boolean",
                "held_on": "date",
                "readings": "number[]",
                "remark": {"tag": "text", "weight": "number"},
            }
        ],
    },
)
VENUE = ClassDefinition(
    "Venue",
    (
        *PLACE.properties,
        Property("phone", "phoneNumber"),
        Property("photo", "blob"),
        *VENUE_DETAILS.properties,
    ),
)

# Property order matches the column order of the CSV files.
MOVIE = define_class(
    "Movie",
    movie_id="number",
    url="text",
    title="text",
    poster_link="text",
    genres="text",
    actors="text",
    director="text",
    description="text",
    date_published="text",
    keywords="text",
    worst_rating="number",
    best_rating="number",
    rating_value="number",
    review_author="text",
    review_body="text",
    review_date="text",
    duration="text",
)

BOOK = define_class(
    "Book",
    title="text",
    author={"name": {"firstName": "text", "lastName": "text"}, "age": "int"},
)
AUTHOR_LIST = define_class(
    "AuthorList",
    genre="text",
    authors=[
        {"firstName": "text", "lastName": "text", "isAlive": "boolean", "age": "int"}
    ],
)
CLASSES_BY_FOLDER = {"books": BOOK, "authors": AUTHOR_LIST}

BULLETIN = define_class(
    "Bulletin",
    title="text",
    byline="text",
    keywords="text[]",
    isUrgent="boolean",
    views="int",
    score="number",
)
GAME = define_class(
    "Game",
    moneyline="text",
    current_period="text",
    is_live="boolean",
    plays="text[]",
    scores="text[]",
    teams="text[]",
)
PERSON = define_class(
    "Person",
    firstName="text",
    lastName="text",
    isAlive="boolean",
    profession="text",
    description="text[]",
    address={"city": "text", "state": "text", "zipcode": "int", "country": "text"},
    phoneNumbers=[{"number": "text", "country": "text"}],
)
OWN_VECTOR = define_class("OwnVector", title="text")
CLASSES_BY_TOPIC = {
    "bulletins": BULLETIN,
    "games": GAME,
    "people": PERSON,
    "vectors": OWN_VECTOR,
}

# Stores a message's raw bytes without parsing them.
RAW_MESSAGE = define_class("RawMessage", msg_value="blob")
# An id-only object with no properties.
MARKER = define_class("Marker")
