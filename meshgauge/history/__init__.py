"""History of homes, access points and radios, ordered by record creation time."""
