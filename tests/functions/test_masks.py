"""Tests for PII masking and detection. All email addresses and numbers are synthetic."""

from pyspark.sql.functions import array_join, lit

from scoremill.functions import masks


def test_mask_email_preserves_only_domain(assert_maps):
    expected = {
        "ann@x.test": "***@x.test",
        "a@b@c": "***@b",
        "a@": "***@",
        "nobody": None,
        "": None,
        None: None,
    }
    assert_maps(masks.mask_email, expected)


def test_mask_digits_preserves_last_four_digits_and_punctuation(assert_maps):
    expected = {
        "+00 (12) 345-678": "+** (**) **5-678",
        "1234": "1234",
        "12345\n": "*2345\n",
        "١٢٣٤٥": "١٢٣٤٥",
    }
    assert_maps(masks.mask_digits, expected | {None: None})


def test_null_permission_masks_email(assert_maps):
    expected = {True: "a@x.test", False: "***@x.test", None: "***@x.test"}
    assert_maps(
        lambda allowed: masks.mask_email_unless_allowed(lit("a@x.test"), allowed),
        expected,
        "boolean",
    )


def test_unknown_mask_level_defaults_to_full_masking(assert_maps):
    expected = {
        "none": "a@x.test",
        "partial": "***@x.test",
        "full": "***",
        "None": "***",
        None: "***",
    }
    assert_maps(
        lambda level: masks.mask_email_by_level(lit("a@x.test"), level), expected
    )


def test_email_tag_takes_precedence_when_selecting_mask(assert_maps):
    assert_maps(
        masks.MASK_FUNCTIONS[masks.get_mask_for_tags([masks.SSN_TAG, masks.EMAIL_TAG])],
        {"1@23456": "***@23456"},
    )
    assert masks.get_mask_for_tags(["owner"]) is None


def test_detects_pii_tags_from_values(assert_maps):
    expected = {
        " a@x.test ": masks.EMAIL_TAG,
        "000-00-0000": masks.SSN_TAG,
        "+00 (12) 345-678": masks.PHONE_TAG,
        "call (000) 555-0100.": masks.PHONE_TAG,
        "write to a@x.test or ring 000.555.0100": f"{masks.EMAIL_TAG} {masks.PHONE_TAG}",
        "meet @ noon": "",
        "2025-03-01": "",
        "5000000000": "",
        "00000000-1111-2222-3333-444444444444": "",
    }
    assert_maps(lambda text: array_join(masks.detect_pii_tags(text), " "), expected)
