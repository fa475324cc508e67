"""A client for HTTP endpoints that implement the common chat-completions protocol."""

import json
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError

from casewright.operators.calls import Reply

# These statuses would affect every call, so fail the job instead of filling the log with failures.
_CONFIG_ERROR_STATUSES = (HTTPStatus.UNAUTHORIZED, HTTPStatus.NOT_FOUND)


def _parse_reply(body: bytes) -> Reply:
    match json.loads(body):
        case {"choices": [{"message": dict(message)} as choice, *_]}:
            content = message.get("content")
            if isinstance(content, str | None):
                # JSON can encode unpaired surrogates, which cannot be stored as UTF-8.
                text = content and content.encode(errors="replace").decode()
                return Reply(
                    text, blocked=choice.get("finish_reason") == "content_filter"
                )
    raise ValueError(f"no chat completion: {body[:200]!r}")


@dataclass(frozen=True)
class ChatEndpoint:
    """A chat client that posts to ``url``. A truncated or malformed response is a failed call.

    Attributes:
        headers: Additional HTTP headers, such as credentials.
        options: Additional request fields, such as the temperature.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    options: Mapping[str, object] = field(default_factory=dict)
    timeout_seconds: float = 120

    def __call__(self, model: str, messages: list[dict]) -> Reply:
        request = urllib.request.Request(
            self.url,
            data=json.dumps(
                {**self.options, "model": model, "messages": messages}
            ).encode(),
            headers={"Content-Type": "application/json", **self.headers},
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return _parse_reply(response.read())
        except HTTPError as error:
            if error.code in _CONFIG_ERROR_STATUSES:
                raise RuntimeError(
                    f"{self.url} rejects calls to {model}: {error}"
                ) from error
            raise
        except (HTTPException, ValueError) as error:
            raise ConnectionError(
                f"{self.url} gave an unusable reply: {error!r}"
            ) from error
