"""Reports on the book of business for analysts, underwriters and finance."""
