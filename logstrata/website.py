"""Site-specific configuration for the log reports."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class Website:
    """A site's origin and the URL paths used by the reports."""

    origin: str = "https://shop.example"
    home: str = "/"
    asset_prefixes: Sequence[str] = ("/static/", "/image/")
    image_prefix: str = "/image/"
    product_prefix: str = "/product/"
    search_prefix: str = "/search/?"
    search_parameter: str = "q"
    login: str = "/login"
    cart: str = "/cart/add"
    checkout: str = "/checkout"
    order: str = "/order/confirm"

    @classmethod
    def from_file(cls, path: str) -> "Website":
        """Load the configuration from a JSON file, using defaults for omitted fields."""
        return cls(**json.loads(Path(path).read_text()))

    @property
    def host(self) -> str:
        """The origin without its scheme."""
        return self.origin.partition("://")[2]


SHOP = Website()
