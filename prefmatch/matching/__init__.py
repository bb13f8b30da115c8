"""DataFrame transformations that turn raw profiles and postings into the matches due to be sent."""
