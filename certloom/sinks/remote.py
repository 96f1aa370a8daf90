"""Clients for two external services: the event collector and the document library that stores the workbooks.

Clients are serialized to the executors, which make the requests. Each call reports an HTTP status, or None
if there was no response. The caller handles authentication and supplies the Authorization header value.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

from certloom.shipping import register_module_by_value
from certloom.sinks.named_files import open_file_system, write_file

register_module_by_value(__name__)

TIMEOUT_SECONDS = 30


class CollectorUnreachable(ConnectionError):
    """Raised when the collector connection test fails."""


class Collector(Protocol):
    """A destination for event envelopes. Senders throttle by waiting `pause_seconds` after every 100 events."""

    pause_seconds: float

    def post(self, body: bytes, key: str) -> int | None:
        """Send one envelope. `key` is an idempotency key, reused across retries so duplicates can be detected."""


class Library(Protocol):
    """A document library that stores files by name."""

    def download(self, name: str) -> tuple[int | None, bytes | None]:
        """Return the HTTP status and, if the file was found, its content."""

    def upload(self, name: str, chunks: Iterable[bytes]) -> int | None:
        """Upload a file and return the HTTP status."""


@dataclass(frozen=True)
class HttpCollector:
    """A collector that accepts JSON via HTTP POST."""

    url: str
    authorization: str = field(repr=False)
    pause_seconds: float = 0.1

    def post(self, body: bytes, key: str) -> int | None:
        headers = {"Content-Type": "application/json", "Idempotency-Key": key}
        return _send_request(
            Request(self.url, body, headers, method="POST"), self.authorization
        )[0]


@dataclass(frozen=True)
class HttpLibrary:
    """A library accessed via HTTP GET and PUT. `url` contains a {name} placeholder for the file name."""

    url: str
    authorization: str = field(repr=False)

    def download(self, name: str) -> tuple[int | None, bytes | None]:
        return _send_request(Request(self._address(name)), self.authorization)

    def upload(self, name: str, chunks: Iterable[bytes]) -> int | None:
        request = Request(
            self._address(name), chunks, {"Content-Type": "text/csv"}, method="PUT"
        )
        return _send_request(request, self.authorization)[0]

    def _address(self, name: str) -> str:
        return self.url.format(name=quote(name, safe=""))


@dataclass(frozen=True)
class FolderLibrary:
    """A library mirrored to a shared folder or bucket. File names are validated to prevent path traversal."""

    uri: str

    def download(self, name: str) -> tuple[int | None, bytes | None]:
        if not _is_file_name(name):
            return int(HTTPStatus.BAD_REQUEST), None
        file_system, root = open_file_system(self.uri)
        try:
            with file_system.open_input_file(f"{root}/{name}") as stream:
                return int(HTTPStatus.OK), stream.read()
        except FileNotFoundError:
            return int(HTTPStatus.NOT_FOUND), None
        except OSError:
            return None, None

    def upload(self, name: str, chunks: Iterable[bytes]) -> int | None:
        if not _is_file_name(name):
            return int(HTTPStatus.BAD_REQUEST)
        file_system, root = open_file_system(self.uri)
        try:
            write_file(file_system, f"{root}/{name}", chunks)
        except OSError:
            return None
        return int(HTTPStatus.CREATED)


def _is_file_name(name: str) -> bool:
    return name not in ("", ".", "..") and "/" not in name and "\0" not in name


def _send_request(
    request: Request, authorization: str
) -> tuple[int | None, bytes | None]:
    """Send a request and return (status, body). Credentials are not forwarded on redirects."""
    request.add_unredirected_header("Authorization", authorization)
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return None, None
