import pytest

from claimflow.sources.headers import Undecodable, decode_sender, decode_words, mail_log_headers


def test_encoded_subject_with_plain_prefix():
    assert decode_words("Re: =?gb2312?B?zajI2g==?=") == "Re: 通融"
    assert decode_words("=?gb2312?B?zajI2g==?=") == "通融"


def test_adjacent_encoded_words_join_without_the_space():
    raw = "=?utf-8?B?MTHmnIjpgJo=?= =?utf-8?B?6J6N5qGI5Lu25riF5Y2V?="
    assert decode_words(raw) == "11月通融案件清单"


def test_q_encoding_and_plain_text():
    assert decode_words("=?gb2312?Q?=CD=A8=C8=DA_x?=") == "通融 x"
    assert decode_words("plain subject") == "plain subject"


def test_undecodable_bytes_raise():
    with pytest.raises(Undecodable):
        decode_words("=?utf-8?B?/w==?=")
    with pytest.raises(Undecodable):
        decode_words("=?no-such-charset?B?YQ==?=")


def test_sender_is_first_encoded_word_or_whole_text():
    assert decode_sender("=?gb2312?B?ye7b2sDtxeIwMdfp?= <team01@claims.example.com>") == "深圳理赔01组"
    assert decode_sender("Al <a@example.com>") == "Al <a@example.com>"


def test_header_log_decoding(spark):
    rows = [
        ("m1", 1, "=?gb2312?B?ye7b2sDtxeIwMdfp?= <t@example.com>", "=?gb2312?B?zajI2g==?=", "Mon, 1 Jan 2018 09:30:00 +0800", "a.xlsx"),
        ("m1", 1, "=?gb2312?B?ye7b2sDtxeIwMdfp?= <t@example.com>", "=?gb2312?B?zajI2g==?=", "Mon, 1 Jan 2018 09:30:00 +0800", "a.xlsx"),
        ("m2", 2, None, "x", "Mon, 1 Jan 2018 09:30:00 +0800", None),
        ("m3", 3, "Al <a@example.com>", "=?utf-8?B?/w==?=", "Mon, 1 Jan 2018 09:30:00 +0800", None),
        ("m4", 4, "Al <a@example.com>", "x", "Mon, 1 Jan 2018 09:30:00 +0000", None),
    ]
    log = spark.createDataFrame(
        rows, "message_id string, arrival_seq long, from_raw string, subject_raw string, date_raw string, attachment_name string"
    )
    out = {r["message_id"]: r for r in mail_log_headers(log).collect()}
    assert len(out) == 4
    assert out["m1"]["sender"] == "深圳理赔01组" and out["m1"]["subject"] == "通融" and out["m1"]["error"] is None
    assert out["m2"]["error"] == "bad_message"
    assert out["m3"]["subject"] is None and out["m3"]["error"] == "bad_message"
    assert out["m4"]["mail_time"] is None and out["m4"]["error"] == "bad_message"
