from claimflow.operators.routing import sender_spellings


def test_spellings_group_by_case_folded_entry(spark):
    # Sender names and addresses are made up for the test.
    messages = spark.createDataFrame(
        [("m1", "Desk <d@example.com>"), ("m2", "DESK <D@EXAMPLE.COM>"), ("m3", "Desk <d@example.com>"),
         ("m4", "Other <o@example.com>"), ("m5", None)],
        "message_id string, sender string",
    )
    allow = spark.createDataFrame([("desk <d@example.com>", "d@example.com")], "sender string, reply_to string")
    got = sorted((r["listed"], r["sender"], r["messages"], r["spellings"]) for r in sender_spellings(messages, allow).collect())
    assert got == [
        ("desk <d@example.com>", "DESK <D@EXAMPLE.COM>", 1, 2),
        ("desk <d@example.com>", "Desk <d@example.com>", 2, 2),
    ]


def test_allowlist_admission_ignores_letter_case(spark):
    from claimflow.operators.routing import sender_allowlist

    # Sender names and addresses are made up for the test.
    senders = [("m1", "Claims Desk <desk@example.net>"), ("m2", "深圳理赔01组"), ("m3", "Nobody <n@example.net>")]
    entries = [("claims desk <desk@example.net>", " desk@example.net "), ("深圳理赔01组", "t01@example.com")]

    def verdicts(msgs, allow):
        m = spark.createDataFrame(msgs, "message_id string, sender string")
        a = spark.createDataFrame(allow, "sender string, reply_to string")
        return sorted((r["message_id"], r["admitted"], r["reply_to"]) for r in sender_allowlist(m, a).collect())

    base = verdicts(senders, entries)
    assert base == [("m1", True, "desk@example.net"), ("m2", True, "t01@example.com"), ("m3", False, None)]
    assert verdicts([(i, s.upper()) for i, s in senders], entries) == base
    assert verdicts(senders, [(s.swapcase(), r) for s, r in entries]) == base
