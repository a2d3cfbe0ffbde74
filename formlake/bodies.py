"""Schemas of the request bodies accepted by intake: fields, types, defaults and limits."""

from dataclasses import dataclass
from typing import Literal

from formlake.schemas import MAX_LENGTHS, QUESTION_TYPES

TEMPLATES_ROUTE = "/templates"
SUBMISSIONS_ROUTE = "/submissions"
DEFAULT_CHANNEL = "virtual"

type MemberType = Literal[
    "string", "integer", "boolean", "object", "list_of_objects", "object_or_list"
]


@dataclass(frozen=True)
class Member:
    """A field of a JSON object. An explicit null is valid only if ``nullable``, regardless of any default."""

    name: str
    type: MemberType
    default: str | int | bool | None = None
    nullable: bool = False
    max_length: int | None = None
    choices: tuple[str, ...] | None = None

    @property
    def required(self) -> bool:
        """Whether omitting this field makes the object invalid."""
        return self.default is None and not self.nullable


@dataclass(frozen=True)
class Body:
    """A request body schema: top-level ``members`` plus one required list of nested objects."""

    route: str
    members: tuple[Member, ...]
    list_name: str
    item_members: tuple[Member, ...]

    @property
    def names_template(self) -> bool:
        """Whether the body references a template, in which case that template must exist."""
        return any(member.name == "template_id" for member in self.members)


def _bounded_string_member(name: str, default: str | None = None) -> Member:
    return Member(name, "string", default, max_length=MAX_LENGTHS[name])


TEMPLATE_BODY = Body(
    TEMPLATES_ROUTE,
    members=(
        _bounded_string_member("name"),
        Member("version", "integer", default=1),
        _bounded_string_member("status", default="published"),
        Member("definition_json", "object", default="{}"),
    ),
    list_name="questions",
    item_members=(
        _bounded_string_member("section_key"),
        _bounded_string_member("question_key"),
        Member("prompt", "string"),
        Member("question_type", "string", choices=QUESTION_TYPES),
        Member("required", "boolean", default=False),
        Member("options", "list_of_objects", nullable=True),
        Member("ordinal", "integer"),
    ),
)

SUBMISSION_BODY = Body(
    SUBMISSIONS_ROUTE,
    members=(
        Member("template_id", "string"),
        _bounded_string_member("respondent_id"),
        _bounded_string_member("channel", default=DEFAULT_CHANNEL),
        Member("metadata_json", "object", default="{}"),
    ),
    list_name="answers",
    item_members=(
        _bounded_string_member("question_key"),
        Member("answer_text", "string", nullable=True),
        Member("answer_numeric", "integer", nullable=True),
        Member("answer_json", "object_or_list", nullable=True),
    ),
)

BODIES = (TEMPLATE_BODY, SUBMISSION_BODY)
