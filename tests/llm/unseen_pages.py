"""Held-out synthetic pages and their expected main text. Do not tune the labeller or its layouts on them."""

TITLE = "Orchard growers try wind machines against late frost"
P = [
    "Growers in the upper valley have put up eleven wind machines since a cold night in May destroyed half their crop.",
    "The tall fans pull warmer air down from above the trees, which can lift the temperature by two or three degrees.",
    "Each one protects about five hectares and burns far less fuel than the rows of heaters that it replaces.",
    "Neighbours have complained of the noise, so the cooperative now sends a message on the evening before a frost.",
    "A report on the first season is due in November.",
]
COMMENT_TEXTS = [
    "We bought one last year and it paid for itself in a single night, although the dog still hates it.",
    "Sprinklers do the same job without waking the whole village. Why does nobody mention that?",
]
H1 = f"<h1>{TITLE}</h1>"
H2 = f"<h2>{TITLE}</h2>"
BODY = "".join(f"<p>{p}</p>" for p in P)
FIRST = "".join(f"<p>{p}</p>" for p in P[:2])
LAST = "".join(f"<p>{p}</p>" for p in P[2:])
LINKS = " ".join(
    f"<a href='/{name}'>{name}</a>"
    for name in ("Start", "Fruit", "Markets", "Machinery", "Contact")
)
MENU = "<ul>" + LINKS.replace("<a", "<li><a").replace("</a>", "</a></li>") + "</ul>"
COPYRIGHT_NOTICE = "© 2024 Valley Grower. All rights reserved."
COOKIE_NOTICE = "We use cookies to count visits and to remember your settings. By going on you agree to that."
NEWSLETTER_PROMO = "Get our weekly letter with prices, weather and field trials, free of charge, every Friday morning."


def render_comments(template: str) -> str:
    return "".join(
        template.format(who=author, said=text)
        for author, text in zip(("Jo", "pear tree"), COMMENT_TEXTS, strict=True)
    )


MARKUPS = [
    f"<div id=masthead>{MENU}</div><div id=primary><div class='hentry type-post'>{H1}<div class=entry-content>{BODY}"
    f"</div></div></div><div id=secondary class=widget-area><h3>Archives</h3>{MENU}</div>"
    f"<div id=colophon>{COPYRIGHT_NOTICE}</div>",
    f"<nav class='navbar navbar-light'>{LINKS}</nav><div class=container><div class=row><div class=col-lg-8>{H1}{BODY}"
    f"</div><div class=col-lg-4><div class=card><h5>Topics</h5>{MENU}</div></div></div></div><footer>{COPYRIGHT_NOTICE}</footer>",
    f"<div id=__next><div class=css-1q8x2>{LINKS}</div><div class=css-9fk3a>{H1}<div class=css-77ab0>{BODY}</div></div>"
    f"<div class=css-x01mm>{LINKS}<span>{COPYRIGHT_NOTICE}</span></div></div>",
    f"<table width=100%><tr><td colspan=2>{LINKS}</td></tr><tr><td width=150>{MENU}</td><td>{H2}{BODY}</td></tr>"
    f"<tr><td colspan=2><font size=1>{COPYRIGHT_NOTICE}</font></td></tr></table>",
    f"<header>{MENU}</header><main><article>{H1}{FIRST}<div class=ad-slot><p>Advertisement</p></div>{LAST}</article>"
    f"</main><div role=dialog class=cmp-banner><p>{COOKIE_NOTICE}</p><button>Agree</button></div>",
    f"<div id=entete>{MENU}</div><div id=contenu>{H1}{BODY}</div><div id=reactions><h3>2 réactions</h3>"
    + render_comments("<div class=reaction><b>{who}</b><p>{said}</p></div>")
    + f"</div><div id=pied>{COPYRIGHT_NOTICE}</div>",
    f"<div class=cabecera>{LINKS}</div><div class=noticia>{H1}<div class=cuerpo>{BODY}</div></div>"
    f"<div class=lateral><h4>Lo más leído</h4>{MENU}</div><div class=pie>{COPYRIGHT_NOTICE}</div>",
    f"<body class='single has-sidebar menu-open'><header>{MENU}</header><article class='story share-enabled'>"
    f"<header>{H1}</header>{BODY}<footer>{LINKS}</footer></article><aside><p>{NEWSLETTER_PROMO}</p></aside></body>",
    f"<div class='flex gap-4 border-b'>{LINKS}</div><div class='mx-auto max-w-2xl prose'>{H1}{BODY}</div>"
    f"<form class='mt-8 p-4'><p>{NEWSLETTER_PROMO}</p><input type=email></form><div class='text-xs text-gray-500'>{COPYRIGHT_NOTICE}</div>",
    f"<div role=banner>{LINKS}</div><div role=main>{H1}{BODY}</div><div role=complementary><p>{NEWSLETTER_PROMO}</p></div>"
    f"<div role=contentinfo>{COPYRIGHT_NOTICE}</div>",
    f"<nav>{MENU}</nav><main><article>{H1}{BODY}</article><section class=responses><h2>Responses (2)</h2>"
    + render_comments(
        "<article><a href=/u>{who}</a><p>{said}</p><a href=/r>Reply</a></article>"
    )
    + "</section></main>",
    f"<div class=docs-side>{MENU}</div><div class=document><div class=section id=frost-and-wind>{H1}{FIRST}"
    f"<div class=section id=related-work>{LAST}</div></div></div><div class=rst-versions>{LINKS}</div>",
    f"<header>{LINKS}</header><article>{H1}"
    + "".join(f"<div data-block=text><p>{p}</p></div>" for p in P)
    + f"</article><section class=more-stories><h2>More stories</h2>{MENU}</section><footer>{COPYRIGHT_NOTICE}</footer>",
    f"<div class=top>{LINKS}</div><div class=txt>{H1}"
    + "".join(f"<div>{p}</div>" for p in P)
    + f"</div><div class=btm>{COPYRIGHT_NOTICE}</div>",
    f"<p>{LINKS}</p><hr>{H1}{BODY}<hr><address>{COPYRIGHT_NOTICE}</address>",
    f"<header>{MENU}</header><article>{H1}{FIRST}<blockquote><p>{P[2]}</p></blockquote><ul><li>{P[3]}<li>{P[4]}</ul>"
    f"</article><footer>{COPYRIGHT_NOTICE}</footer>",
    f"<div class=gdpr-bar><p>{COOKIE_NOTICE}</p></div><div class=site-head>{MENU}</div><div itemscope class=node>{H1}"
    f"<div itemprop=articleBody class='field field--body'>{BODY}</div></div><div class=site-foot>{COPYRIGHT_NOTICE}</div>",
    f"<div id=kop>{MENU}</div><div id=inhoud><div class=bericht>{H2}{BODY}</div><ol class=reacties>"
    + render_comments("<li><cite>{who}</cite> schreef:<p>{said}</p></li>")
    + f"</ol></div><div id=voet>{COPYRIGHT_NOTICE}</div>",
    f"<app-root><app-toolbar>{LINKS}</app-toolbar><app-story>{H1}{BODY}</app-story>"
    f"<app-legal><div>{COPYRIGHT_NOTICE}</div></app-legal></app-root>",
    f"<header>{MENU}</header><main>{H1}{FIRST}<div class=newsletter-signup><p>{NEWSLETTER_PROMO}</p><form><input></form></div>"
    f"{LAST}<div class=tags>{LINKS}</div></main><footer>{COPYRIGHT_NOTICE}</footer>",
]
UNSEEN_SITES = [(markup, [TITLE, *P]) for markup in MARKUPS]
